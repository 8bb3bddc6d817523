"""Search for secrets in texts, with a random forest against false positives.

Candidates are long words with a digit, every value that follows the name of a
secret, such as a password, and the passwords in connection addresses. A random
forest judges each from its length, its character transitions, how much of it
dictionary words cover, the path or address it is part of, and the words next to it. The forest learns
from labelled findings. Everything runs as DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_LENGTH = 12
SECRET_FROM = 0.5
CANDIDATE = r"[A-Za-z0-9+/_\-]{12}|[0-9][A-Za-z0-9+/_\-]{8}"
# An optional name with = or :, an optional quote, the value, closing marks.
PARTS = r"""\A[("'`]*(?:([A-Za-z][A-Za-z0-9_.\-]*)["']?[=:]+["']?)?(.*?)[)"'`.,;!?]*\z"""
SECRET_NAME = r"(?i)pass(word|wd|phrase)?\b|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth(orization)?\b"
NAMED = rf"""(?i)\A[("'`]*[A-Za-z0-9_.\-]*(?:{SECRET_NAME[4:]})[A-Za-z0-9_.\-]*["']?[=:]+["']?[^=:"']"""
# user:password@ after the scheme of an address; the password may hold any mark but these.
IN_ADDRESS = r"://[^/@:]*:([^/@]+)@"
MARKS = r"""\A[=:"'`(){}\[\].,;!?>-]*\z"""
DICTIONARY = (
    r"(?i)the|and|tion|ing|ment|able|http|www|com|org|net|html|example|index|page|user|data|file|test|name|version|"
    r"release|mail|image|content|default|system|number|public|order|with|from|that|this|have|report|final|draft|build"
)
PLAIN_WORDS = (
    "is must was for of and the holder garden expired field required string true false null none reset service "
    "policy that should will can has been information optional invalid missing changed in to from with"
).split()
FEATURES = {
    "length": lambda v: F.length(v),
    "transitions": lambda v: pieces(v, r"[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+") / F.length(v),
    "digits": lambda v: covered(v, "[0-9]"),
    "capitals": lambda v: covered(v, "[A-Z]"),
    "hexadecimal": lambda v: covered(v, "[0-9a-f]"),
    "dictionary": lambda v: covered(v, DICTIONARY),
    "path": lambda v: covered(v, r"[/.\\@:?&#%]"),
    "known_prefix": lambda v: v.rlike(r"\A(AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|glpat-|eyJ)").cast("double"),
}
CONTEXT = ["named", "named_before", "assigned"]


def pieces(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def covered(value: Column, pattern: str) -> Column:
    """The share of the characters that the pattern's matches cover."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (number of the word), ``word`` and the two words ``before`` of every candidate."""
    words = documents.select("doc_id", F.split("text", r"[ \t\n\r]+").alias("words"))

    def suspicious(place: Column) -> Column:
        word = F.get("words", place)
        last, earlier = F.get("words", place - 1), F.get("words", place - 2)
        long = (F.length(word) >= MIN_LENGTH) & word.rlike("[0-9]") & word.rlike(CANDIDATE)
        follows = last.rlike(SECRET_NAME) | (last.isin("=", ":", "=>", ":=") & earlier.rlike(SECRET_NAME))
        return long | word.rlike(NAMED) | word.rlike(IN_ADDRESS) | (F.coalesce(follows, F.lit(False)) & ~word.rlike(MARKS))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), suspicious)
    found = words.select("doc_id", "words", F.explode(places).alias("place"))
    before = F.array_join(F.slice("words", F.greatest(F.col("place") - 1, F.lit(1)), F.least(F.col("place"), F.lit(2))), " ")
    return found.select("doc_id", "place", F.get("words", F.col("place")).alias("word"), before.alias("before"))


def with_features(found: DataFrame) -> DataFrame:
    """Add ``value`` (the candidate without its name and marks) and the features."""
    inside = F.regexp_extract("word", IN_ADDRESS, 1)
    name = F.when(inside != "", "password").otherwise(F.regexp_extract("word", PARTS, 1))
    split = found.withColumn("value", F.when(inside != "", inside).otherwise(F.regexp_extract("word", PARTS, 2))).where(F.length("value") > 0)
    split = split.withColumns({k: make(F.col("value")).cast("double") for k, make in FEATURES.items()})
    return split.withColumns(
        {
            "named": name.rlike(SECRET_NAME).cast("double"),
            "named_before": F.col("before").rlike(SECRET_NAME).cast("double"),
            "assigned": ((F.length(name) > 0) | F.col("before").rlike("[=:]>?$")).cast("double"),
        }
    )


def labelled_findings(spark: SparkSession, rows_per_kind: int = 120) -> DataFrame:
    """The built-in training table: ``word``, ``before`` and whether it is a ``secret``.

    All values are invented: digests of row numbers, put in the places where
    secrets and the usual false positives are found.
    """
    i = F.col("id").cast("string")
    digest, digits = F.sha1(i), F.translate(F.sha2(i, 256), "abcdef", "012345")
    letters = F.upper(F.translate(F.md5(i), "0123456789abcdef", "QWERTY2U7OP5KDFG"))
    mixed = F.translate(F.base64(F.unhex(F.sha2(i, 256))), "=", "")
    size = F.pmod(F.col("id"), F.lit(24)).cast("int") + 16
    letters_only = F.translate(F.sha1(F.concat(i, F.lit("w"))), "0123456789abcdef", "qwertyuiopasdfgh")
    short = F.pmod(F.col("id"), F.lit(9)).cast("int") + 4
    chosen = F.concat(F.substr(letters_only, F.lit(1), short), F.substr(digits, F.lit(1), F.pmod(F.col("id"), F.lit(4)).cast("int") + 1))
    marked = F.concat(F.initcap(F.substr(letters_only, F.lit(1), short)), F.substr(digits, F.lit(1), F.lit(1)), F.lit("&"), F.substr(digits, F.lit(2), F.lit(1)))
    plain = F.array(*(F.lit(w) for w in PLAIN_WORDS))
    plain = F.get(plain, F.pmod(F.col("id"), F.lit(len(PLAIN_WORDS))).cast("int"))
    kinds = [
        (1, F.concat(F.lit("password="), chosen), "use the"),
        (1, F.concat(F.lit("api_key="), chosen), "and then"),
        (1, F.concat(F.lit("password="), marked), "in the"),
        (1, F.concat(F.lit("secret:"), F.substr(letters_only, F.lit(1), short + 6)), "we had"),
        (1, chosen, "the password:"),
        (1, marked, "password ="),
        (0, plain, "the password"),
        (0, plain, "a token"),
        (0, plain, "the secret:"),
        (0, F.concat(F.lit("password="), plain), "with the"),
        (0, F.concat(F.lit("token:"), plain), "set the"),
        (0, F.substr(letters_only, F.lit(1), short), "the secret"),
        (1, F.concat(F.lit("password="), F.substr(digest, F.lit(1), size)), "use the"),
        (1, F.concat(F.lit('"'), digest, F.lit('"')), "token ="),
        (1, F.substr(mixed, F.lit(1), size), "api_key :"),
        (1, F.concat(F.lit("AKIA"), F.substr(letters, F.lit(1), F.lit(16))), "found in"),
        (1, F.concat(F.lit("ghp_"), F.substr(mixed, F.lit(1), F.lit(36))), "we had"),
        (1, F.concat(F.lit("secret:"), F.substr(mixed, F.lit(1), size)), "and then"),
        (0, F.substr(digits, F.lit(1), F.lit(16)), "call the"),
        (0, F.concat_ws(".", *(F.substr(digits, F.lit(3 * k + 1), F.lit(3)) for k in range(4))), "address is"),
        (0, F.concat(F.lit("info."), F.substr(digits, F.lit(1), F.lit(2)), F.lit("@mail.example.com")), "write to"),
        (0, F.concat(F.lit("https://www.example.com/page/"), F.substr(digest, F.lit(1), size)), "see also"),
        (0, F.concat(F.lit("/data/files/report-"), F.substr(digits, F.lit(1), F.lit(8)), F.lit(".html")), "in the"),
        (0, F.concat(F.lit("version-"), F.substr(digits, F.lit(1), F.lit(3)), F.lit("-final-release")), "the new"),
        (0, F.concat(F.lit("+"), F.substr(digits, F.lit(1), F.lit(12))), "phone :"),
        (0, digest, "commit of"),
    ]
    numbers = spark.range(rows_per_kind)
    found = None
    for secret, word, before in kinds:
        part = numbers.select(word.alias("word"), F.lit(before).alias("before"), F.lit(float(secret)).alias("secret"))
        found = part if found is None else found.unionByName(part)
    return found


def train(findings: DataFrame) -> PipelineModel:
    """Fit the forest on ``word``, ``before`` and ``secret`` (0 or 1); rows with a NULL are left out."""
    steps = [
        VectorAssembler(inputCols=[*FEATURES, *CONTEXT], outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=24, maxDepth=7, seed=1, probabilityCol="chances"),
    ]
    return Pipeline(stages=steps).fit(with_features(findings.select("word", "before", "secret").dropna()))


def scan(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per secret: ``doc_id``, ``place`` (word number from 0), ``value_sha256``, ``length`` and ``score``.

    Reads ``doc_id`` and ``text``. The values themselves are not given out. NULL
    and empty texts hold none; repeated rows and repeated secrets are all listed.
    """
    scored = model.transform(with_features(candidates(documents.select("doc_id", "text"))))
    score = vector_to_array("chances")[1]
    return scored.select(
        "doc_id", "place", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), score.alias("score")
    ).where(F.col("score") >= SECRET_FROM)
