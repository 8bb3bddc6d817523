"""Removal of lines that recur across documents, by log templates.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, where a token with a digit counts as variable.
The lines of one leaf share a template: at each place the token that most of
the leaf's different lines have there; a line belongs to it if enough of its
tokens fit. A template found in enough different documents is dropped from all
of them, and so is any line that recurs word for word, however short. Copies of
one document share all their lines; they count as one document here, so that
removing copies stays the task of deduplication. Everything runs as DataFrame
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.operators.skew import salted_lookup_join

LEAF_LINES = 100_000


@dataclass(frozen=True)
class TemplateTree:
    """A line or template recurs from ``min_documents`` different documents on.

    ``min_share`` is the share of a line's tokens that must fit its leaf's
    template. Lines of fewer than ``min_tokens`` tokens go only when they recur
    word for word: they are too short to tell a template from an ordinary
    sentence. ``own_share`` is the share of its characters that a document must
    have in lines of its own to differ from a near copy.
    """

    leading_tokens: int = 3
    min_tokens: int = 4
    min_documents: int = 5
    min_share: float = 0.6
    own_share: float = 0.15


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def lines_of(documents: DataFrame) -> DataFrame:
    """The different lines of every document that are not blank, with the key of the whole ``text``."""
    split = documents.select(F.xxhash64("text").alias("text"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    return split.where(F.col("line").rlike(r"\S"))


def with_leaf(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """``text``, ``line`` (its key), ``chars``, ``tokens`` and ``leaf``, which is NULL for lines too short for a template."""
    tokens = lines.select("text", line_key(F.col("line")).alias("line"), F.length("line").alias("chars"), F.split(F.trim("line"), " ").alias("tokens"))
    leading = F.transform(
        F.slice("tokens", 1, tree.leading_tokens), lambda token: F.when(token.rlike("[0-9]"), "").otherwise(token)
    )
    return tokens.withColumn("leaf", F.when(F.size("tokens") >= tree.min_tokens, F.xxhash64(F.size("tokens"), leading)))


def with_family(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """``family``, ``leaf`` and ``line`` of every line of every different text.

    The family is the least key among the lines that are about as rare as the
    rarest ``own_share`` of the text. Copies and near copies have these lines in
    common; unrelated documents do not, however many recurring lines they share.
    """
    shared = lines.groupBy("line").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").checkpoint()
    counted = lines.join(shared, "line", "left").select(
        "text", F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), F.col("chars").cast("long").alias("chars"), "line", "leaf").alias("one")
    )
    texts = counted.groupBy("text").agg(F.array_sort(F.collect_list("one")).alias("lines"), F.sum("one.chars").alias("chars"))
    none = F.struct(F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("texts"))
    rare = F.aggregate(
        "lines",
        none,
        lambda seen, one: F.struct(
            (seen["chars"] + one["chars"]).alias("chars"),
            F.when(seen["chars"] < tree.own_share * F.col("chars"), one["texts"]).otherwise(seen["texts"]).alias("texts"),
        ),
    )["texts"]
    texts = texts.select("lines", rare.alias("rare"))
    own = F.filter("lines", lambda one: (2 * one["texts"] >= F.col("rare")) & (one["texts"] < 2 * F.col("rare")))
    families = texts.select(F.array_min(F.transform(own, lambda one: one["line"])).alias("family"), F.explode("lines").alias("one"))
    return families.select("family", "one.leaf", "one.line")


def recurring_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """The keys (``line``) of all lines to drop."""
    lines = with_leaf(lines_of(documents), tree)
    different = lines.groupBy("text", "line").agg(F.first("chars").alias("chars"), F.first("leaf").alias("leaf")).checkpoint()
    found = with_family(different, tree).distinct().checkpoint()
    counts = found.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("families"))
    recurs = F.col("families") >= tree.min_documents
    # Leaves with several lines that together may recur; a single line is its own template.
    leaves = counts.where("leaf IS NOT NULL").groupBy("leaf").agg(F.count(F.lit(1)).alias("lines"), F.sum("families").alias("families"))
    leaves = leaves.where((F.col("lines") > 1) & recurs).select("leaf", "lines").checkpoint()

    def with_leaf_data(rows: DataFrame, data: DataFrame, row_bytes: int) -> DataFrame:
        # The many lines of a large leaf are dealt over several tasks.
        return salted_lookup_join(rows, data, "leaf", leaves, "lines", rows_per_split=LEAF_LINES, lookup_row_bytes=row_bytes)

    codes = F.transform("tokens", lambda token: (F.pmod(F.hash(token), F.lit(1 << 16)) - (1 << 15)).cast("short"))
    coded = with_leaf_data(lines.where("leaf IS NOT NULL").select("leaf", "line", codes.alias("tokens")), leaves.select("leaf"), 32)
    members = coded.groupBy("leaf", "line").agg(F.first("tokens").alias("tokens")).checkpoint()
    votes = members.select("leaf", F.posexplode("tokens").alias("place", "token")).groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("votes"))
    usual = votes.groupBy("leaf", "place").agg(F.max(F.struct("votes", "token"))["token"].alias("token"))
    template = usual.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "token")))["token"].alias("usual")).checkpoint()
    longest = template.agg(F.max(F.size("usual"))).first()[0] or 0
    equal = F.size(F.filter(F.zip_with("tokens", "usual", lambda token, usual: token == usual), lambda same: same))
    fitting = with_leaf_data(members, template, 2 * longest + 64).where(equal >= tree.min_share * F.size("tokens")).select("leaf", "line").checkpoint()
    families = found.join(fitting, ["leaf", "line"], "left_semi").select("leaf", "family").distinct()
    templates = families.groupBy("leaf").agg(F.count(F.lit(1)).alias("families")).where(recurs)
    by_template = with_leaf_data(fitting, templates.select("leaf"), 32).select("line")
    return counts.where(recurs).select("line").unionByName(by_template).distinct()


def drop_recurring_lines(documents: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """``doc_id``, ``text`` without recurring lines, ``n_lines`` and ``n_dropped`` for every row of ``documents``.

    A NULL text stays NULL and an empty one empty, both with 0 lines dropped.
    Repeated rows are copies of one document.
    """
    workspace.shared_root(documents.sparkSession)  # where checkpoints go
    # A row without an id is matched by its text: equal texts lose the same lines.
    given = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"))
    drops = recurring_lines(given, tree).checkpoint()
    lines = given.select("row", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
    found = lines.join(drops, "line").groupBy("row").agg(F.collect_set("line").alias("drops"))
    all_lines = F.split("text", "\n")
    kept = F.when(F.col("drops").isNull(), all_lines).otherwise(
        F.filter(all_lines, lambda line: ~F.array_contains("drops", line_key(line)))
    )
    return (
        given.join(found, "row", "left")
        .select("doc_id", F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"), kept.alias("kept"), "text")
        .select(
            "doc_id",
            F.when(F.col("text").isNotNull(), F.array_join("kept", "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        )
    )
