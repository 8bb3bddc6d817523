"""The category taxonomy, from a table or from its JSON configuration file.

The configuration is one JSON object mapping each category name to a list of
lower-case hint words. Reading it with Spark (whole text, ``from_json`` as a
map, ``explode``) lets the category list change without a code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_taxonomy_json(spark: SparkSession, path: str) -> DataFrame:
    """(category, keywords) rows from a JSON object of category -> hint words."""
    text = spark.read.text(path, wholetext=True)
    mapping = F.from_json(F.col("value"), "map<string, array<string>>")
    return text.select(F.explode(mapping).alias("category", "keywords")).select(
        "category", F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords")
    )
