"""Classification quality: confusion counts, precision/recall/F1 and exact one-vs-rest AUC.

Everything is computed from aggregates. The AUC needs, for every positive,
the number of negatives with a lower score; that is a running total over
scores sorted within each class. A window over a whole class would put every
scored row of that class in one task, so the running total is built in two
levels instead: rows are range-partitioned on (class, score) and pinned with
a checkpoint, each partition computes its local running total, and each
partition adds the totals of the partitions before it (a table of at most
partitions x classes rows, broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def confusion_counts(rows: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """(label, predicted, rows) for every pair that occurs."""
    return rows.groupBy(F.col(label_col).alias("label"), F.col(pred_col).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Per class: tp, fp, fn, precision, recall, f1; plus a macro row with class_name NULL."""
    tp = confusion.where(F.col("label") == F.col("predicted")).groupBy(F.col("label").alias("class_name")).agg(
        F.sum("rows").alias("tp")
    )
    predicted = confusion.groupBy(F.col("predicted").alias("class_name")).agg(F.sum("rows").alias("pred_total"))
    actual = confusion.groupBy(F.col("label").alias("class_name")).agg(F.sum("rows").alias("label_total"))
    classes = predicted.join(actual, on="class_name", how="full").join(tp, on="class_name", how="left")
    t = F.coalesce(F.col("tp"), F.lit(0))
    fp = F.coalesce(F.col("pred_total"), F.lit(0)) - t
    fn = F.coalesce(F.col("label_total"), F.lit(0)) - t
    per = classes.select(
        "class_name",
        t.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
    )
    per = per.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    )
    per = per.withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ),
    )
    macro = per.agg(
        F.lit(None).cast("string").alias("class_name"),
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )
    return per.unionByName(macro)


def running_total_before(df: DataFrame, group_col: str, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within a group (aggregate first). Two-level
    prefix sum over a range partitioning; no task ever holds a whole group.
    """
    pinned = (
        df.repartitionByRange(group_col, order_col).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    )
    before = Window.partitionBy(group_col).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pinned.groupBy("__pid", group_col)
        .agg(F.sum(value_col).alias("__part"))
        .withColumn("__offset", F.coalesce(F.sum("__part").over(before), F.lit(0)))
        .drop("__part")
    )
    local_before = Window.partitionBy("__pid", group_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = pinned.withColumn("__local", F.coalesce(F.sum(value_col).over(local_before), F.lit(0)))
    return local.join(F.broadcast(offsets), on=["__pid", group_col]).withColumn(
        out_col, F.col("__local") + F.col("__offset")
    ).drop("__pid", "__local", "__offset")


def one_vs_rest_auc(scored: DataFrame, label_col: str, probs_col: str) -> DataFrame:
    """Per class: positives, negatives and the exact AUC (ties count one half); plus a macro row.

    ``scored`` holds one row per scored item with its true label and an array
    of (label, prob). Classes are the labels that appear in the arrays; a
    class missing from a row's array scores 0 for that row.
    """
    entries = F.filter(F.col(probs_col), lambda p: p["label"].isNotNull())
    labels = F.array_distinct(F.transform(entries, lambda p: p["label"]))

    def class_score(c: Column) -> Column:
        matches = F.filter(F.col(probs_col), lambda p: p["label"] == c)
        return F.struct(c.alias("c"), F.coalesce(F.array_max(F.transform(matches, lambda p: p["prob"])), F.lit(0.0)).alias("s"))

    listed = scored.select(F.col(label_col).alias("label"), F.explode(F.transform(labels, class_score)).alias("cs"))
    positive = F.coalesce(F.col("label") == F.col("cs.c"), F.lit(False))
    seen = listed.groupBy(F.col("cs.c").alias("class_name"), F.col("cs.s").alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    # Rows whose array lacks a class score 0 for it; their number follows from the totals.
    rows = scored.count()
    actual = scored.groupBy(F.col(label_col).alias("class_name")).agg(F.count(F.lit(1)).alias("actual"))
    absent = (
        seen.groupBy("class_name").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).join(actual, "class_name", "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)))
        .select("class_name", F.lit(0.0).alias("score"), (F.col("actual") - F.col("p")).alias("pos"), (F.lit(rows) - F.col("actual") - F.col("n")).alias("neg"))
    )
    grid = seen.unionByName(absent.where("pos + neg > 0")).groupBy("class_name", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = running_total_before(grid, "class_name", "score", "neg", "neg_below")
    auc = ranked.groupBy("class_name").agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__wins"),
    )
    per = auc.select(
        "class_name",
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("__wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )
    macro = per.agg(
        F.lit(None).cast("string").alias("class_name"),
        F.sum("positives").cast("bigint").alias("positives"),
        F.sum("negatives").cast("bigint").alias("negatives"),
        F.avg("auc").alias("auc"),
    )
    return per.unionByName(macro)
