"""Secrets in texts, with false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it, a value of any length that
is assigned to a word like "password", or the user part of an address. The forest judges it by
its length, how often its characters change their kind, how much of it is dictionary
words, whether it stands in a path, and the words before it. It is trained from
labelled findings. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.shared import saved

#: Labelled findings that the forest is trained on, about.
SAMPLE = 20_000
TREES, DEPTH = 20, 6

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
#: Words that occur within identifiers, paths and placeholders.
DICTIONARY = (
    "access account admin api app auth background class client cloud code config content data database default "
    "document download example file form header home html http image index info key label license link list local "
    "login main message name number page password path placeholder private public request response sample secret "
    "section server service session source static string style table test text token type update upload user value "
    "version window your the and for with from that this"
).split()
#: Words before a secret.
KEYWORDS = r"(?i)(pass(word|wd|phrase)?|secret|token|api.?key|credential|bearer|private.?key|auth)"
#: A name with such a word in it, then what assigns; the value comes next.
_NAME = KEYWORDS + r"[\w\-]*[\"'\]]*"
ASSIGNED = _NAME + r"\s*[=:]>?\s*(\"[^\"]+|'[^']+|[^\s\"'=:>,;&][^\s\"',;&]*)"
USER = r"://([^\s/@]+)@"
#: Words that a quoted value can have.
QUOTED = 64
FEATURES = ["size", "digits", "upper", "changes", "different", "dictionary", "path", "keyword", "hexadecimal"]


def candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """All candidates: ``id``, ``word_at`` (the word of the text it stands in), ``finding``, ``word`` and ``before``."""
    rows = docs.select(F.col(id_column).alias("id"), F.split(F.col(text_column), r"\s+").alias("words"))

    def likely(x: Column) -> Column:
        word, last = x["word"], F.coalesce(F.get("words", x["word_at"] - 1), F.lit(""))
        assigned = word.contains("=") | word.contains(":") | last.endswith("=") | last.endswith(":") | last.endswith(">")
        return assigned | (F.length(word) >= 16) & word.rlike("[0-9]")

    def with_context(x: Column) -> Column:
        at = x["word_at"]
        before = F.array_join(F.slice("words", F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3))), " ")
        after = F.array_join(F.slice("words", at + 2, QUOTED - 1), " ")
        open_quote = x["word"].rlike(r"""(^|[=:>])("[^"]*|'[^']*)$""")
        return F.struct(
            at.alias("word_at"), x["word"].alias("word"), F.when(at > 0, before).otherwise("").alias("before"),
            F.when(open_quote, after).otherwise("").alias("after"),
        )

    numbered = F.transform("words", lambda w, i: F.struct(i.alias("word_at"), w.alias("word")))
    near = rows.select("id", F.explode(F.transform(F.filter(numbered, likely), with_context)).alias("hit")).select("id", "hit.*")
    name = F.regexp_extract("before", _NAME + r"\s*([=:]>?)?$", 0)
    closed = F.regexp_extract("after", r"""^[^"']*["']""", 0)
    text = F.concat(name, F.lit(" "), "word", F.when(closed != "", F.concat(F.lit(" "), closed)).otherwise(""))
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(3)), lambda x: F.regexp_replace(x, "^[\"']", ""))
    runs = F.filter(F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), F.lit(1)), lambda x: x.rlike("[0-9]"))
    others = F.array_distinct(F.concat(values, F.regexp_extract_all("word", F.lit(USER), F.lit(1))))
    findings = F.concat(runs, F.filter(others, lambda x: ~F.array_contains(runs, x)))
    return near.select("id", "word_at", "word", "before", F.explode(findings).alias("finding"))


def with_features(found: DataFrame) -> DataFrame:
    """Adds what the forest looks at."""
    size = F.length("finding")

    def share(pattern: str, text: Column | str = "finding") -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    context = F.concat_ws(" ", "before", F.expr("left(word, instr(word, finding) - 1)"))
    values = {
        "size": size,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "changes": F.regexp_count("finding", F.lit("[a-z][^a-z]|[A-Z][^A-Z]|[0-9][^0-9]")) / size,
        "different": F.size(F.array_distinct(F.split("finding", ""))) / size,
        "dictionary": share("|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower("finding")),
        "path": F.col("word").rlike(r"[/\\.][^/\\.]+[/\\.]|://|@"),
        "keyword": context.rlike(KEYWORDS),
        "hexadecimal": F.col("finding").rlike("^[0-9a-f]+$"),
    }
    return found.withColumns({name: value.cast("double") for name, value in values.items()})


def format_label(finding: str = "finding") -> Column:
    """1 for what has the form of an issued or assigned secret, 0 for what cannot be one, else NULL."""
    issued = F.col(finding).rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abp]-")
    assigned = F.concat("before", F.lit(" "), "word").rlike(KEYWORDS + r"\"?\s*[=:]\s*\"?[A-Za-z0-9+/_\-]{16,}")
    no_secret = F.col(finding).rlike(r"^[0-9]+$|^[0-9\-]+$") | F.col("word").rlike("^/")
    return F.when(issued | assigned, 1.0).when(no_secret, 0.0)


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``probability``, the forest's belief that a finding is a secret.

    ``labelled`` has the same features and ``label``, 1 or 0. With labels of one kind
    only, that kind is the belief for all; without any, it is 1, so nothing is removed.
    """
    sizes = {r["label"]: r["count"] for r in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.withColumn("probability", F.lit(float(next(iter(sizes), 1.0))))
    share = min(1.0, SAMPLE / sum(sizes.values()))
    chosen = labelled.where("label is not null").where(F.pmod(F.xxhash64("id", "word_at", "finding"), F.lit(1_000_000)) < share * 1_000_000)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(vectors.transform(chosen))
    judged = forest.transform(vectors.transform(found))
    return judged.withColumn("probability", vector_to_array("probability")[1])


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All candidates in all texts, with the forest's judgement.

    ``labelled`` has findings as ``with_features`` gives them, and a ``label``; without it,
    findings whose form leaves no doubt are the labelled ones. Returns one row per
    candidate: the document's id, ``word_at``, ``finding``, ``probability`` and ``secret``.
    NULL and empty texts have none; a finding that occurs again has a row each time.
    Other columns are not read. An empty table gives an empty result.
    """
    found = saved(with_features(candidates(docs, id_column, text_column)), "candidates")
    labelled = found.withColumn("label", format_label()) if labelled is None else labelled
    judged = judge(found, labelled)
    return judged.select(F.col("id").alias(id_column), "word_at", "finding", "probability", (F.col("probability") >= 0.5).alias("secret"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidates in all ``documents``; the findings themselves are shown as SHA-256 only."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "word_at", F.sha2("finding", 256).alias("finding_sha256"), "probability", "secret")
