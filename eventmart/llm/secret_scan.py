"""Secret scanning with a random forest that removes false positives.

A pattern finds every string that could be a credential: what is assigned to a
credential's name or quoted after it, and what looks like a key by itself. A forest trained on
labelled findings then judges each by its length, its character transitions,
how much of it is dictionary words, the path it comes from and the words beside
it. All of it runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the keys of well-known services begin.
KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-|AIza|glpat-)"

#: The name of a credential, up to the value that is assigned to it or quoted after it.
NAMED = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential)\w{0,12}[\"']?\s{0,3}"

#: The ends of a private key written as a block of lines.
BLOCK_BEGIN, BLOCK_END = ("-----" + word + r" [A-Z ]{0,30}PRIVATE KEY-----" for word in ("BEGIN", "END"))

#: What stands before a password inside an address, user included.
ADDRESS = r"://[^\s/:@]{0,64}:"

#: A private key block, a password inside an address, a value of any form after a credential's name, a key with a known
#: beginning, or a whole run of 16 or more key characters with a digit among them. Short looks back come first, as they
#: rule out most places at little cost.
CANDIDATE = (
    rf"{BLOCK_BEGIN}[\s\S]{{1,20000}}?{BLOCK_END}"
    rf"|(?<=:)(?<={ADDRESS})[^\s/@]++(?=@)"
    rf"|(?<=[\"'`])(?<={NAMED}(?:[=:]>?|is)?\s{{0,3}}[\"'`])(?!\s*[=:]>?\s*[\"'`])(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`))"
    rf"|(?<=[=:>\"'`]\s{{0,3}})(?<={NAMED}[=:]>?\s{{0,3}}[\"'`]?)[^\s\"'`=:>][^\s\"'`]*+"
    rf"|(?<![A-Za-z0-9_+/-]){KEY_PREFIX}[A-Za-z0-9_+/-]{{12,}}+={{0,2}}"
    r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
)

#: Words that people put into names, addresses and placeholders but that random keys lack.
DICTIONARY = (
    "about", "account", "admin", "article", "change", "client", "config", "data", "default", "demo", "docs", "example",
    "file", "goes", "here", "home", "house", "image", "index", "insert", "install", "item", "link", "local", "login",
    "name", "news", "order", "page", "password", "photo", "placeholder", "post", "product", "report", "sample",
    "secret", "server", "session", "some", "test", "text", "the", "this", "token", "user", "value", "version", "video",
    "with", "your",
)

#: Values that stand after a credential's name without being one.
PLAIN = (
    "required", "optional", "string", "none", "null", "true", "false", "str", "password", "changed", "missing", "expired",
    "invalid", "hidden", "the", "your_password", "<password>", "********", "${PASSWORD}", "example", "enter your password",
)

#: Names before a value that speak for a credential, and words that speak for a checksum or a number.
CREDENTIAL = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|bearer|auth\w*)"
HARMLESS = r"(?i)\b(commit|revision|sha\d*|md5|checksum|digest|hash|etag|uuid|guid|id|number|order|card|phone|isbn|version|file|see)"
TEST_PATH = r"(?i)(^|[/._-])(tests?|examples?|samples?|docs?|fixtures?|mocks?)([/._-]|$)"

FEATURES = (
    "length", "digits", "capitals", "transitions", "variety", "hexadecimal", "numeric", "key_prefix", "words",
    "separators", "marks", "credential_before", "assigned", "harmless_before", "in_address", "before_host", "test_path",
)

REMOVED = "[secret removed]"


def candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Every candidate string of every text with the characters around it.

    Returns doc_id, path, finding (its number in the text, from 0), value,
    before (up to 48 characters) and after (one character).
    """
    found = docs.select(
        "doc_id",
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("values"),
        "text",
    )
    found = found.filter(F.size("values") > 0).withColumn("gaps", F.split("text", CANDIDATE))
    parts = F.transform(
        "values",
        lambda value, i: F.struct(
            value.alias("value"),
            F.right(F.get("gaps", i), F.lit(48)).alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(1)).alias("after"),
        ),
    )
    return found.select("doc_id", "path", F.posexplode(parts).alias("finding", "part")).select("doc_id", "path", "finding", "part.*")


def measured(found: DataFrame) -> DataFrame:
    """``found`` with the forest's features, all numbers."""
    value, before = F.col("value"), F.col("before")
    length = F.length(value)

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    left = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    return found.withColumns(
        {
            "length": length.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "transitions": share("(?=[a-z][A-Z0-9]|[A-Z][a-z0-9]|[0-9][A-Za-z])"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
            "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
            "numeric": flag(value.rlike("^[0-9_/+-]+$")),
            "key_prefix": flag(value.rlike(f"^(?:{KEY_PREFIX}|{BLOCK_BEGIN})")),
            "words": 1 - left / length,
            "separators": share("[_/+-]"),
            "marks": share("[^A-Za-z0-9_/+-]"),
            "credential_before": flag(before.rlike(CREDENTIAL + r"\W{0,6}(is\W)?$")),
            "assigned": flag(before.rlike(r"[=:]\s*[\"'`]?$")),
            "harmless_before": flag(before.rlike(HARMLESS + r"\W{0,4}$")),
            "in_address": flag(before.rlike(r"(://|www\.)\S*$") | (F.col("after") == "@") | before.rlike(r"[.@/]$")),
            "before_host": flag(before.rlike(ADDRESS + "$") & (F.col("after") == "@")),
            "test_path": flag(F.col("path").rlike(TEST_PATH)),
        }
    )


def starter_findings(spark: SparkSession, size: int = 2400) -> DataFrame:
    """Labelled findings to train on where a team has none of its own: path, text and secret.

    Lines of ordinary forms are filled with values drawn from hashes: keys in
    assignments, headers and prose, against checksums, identifiers, addresses,
    numbers, file names and placeholders.
    """
    digest = F.sha2(F.concat(F.lit("finding"), F.col("id").cast("string")), 512)
    packed = F.translate(F.base64(F.unhex(digest)), "+/=", "Qx7")
    hexes, keys = F.substring(digest, 1, 40), F.substring(packed, 1, 36)
    number = F.translate(F.substring(digest, 1, 19), "abcdef", "123456")
    upper = F.upper(F.substring(packed, 5, 16))
    letters = F.translate(upper, "0123456789", "QWERTZUIOP")
    short = F.substring(packed, 3, (F.col("id") % 7 + 4).cast("int"))
    marked = F.concat(short, F.element_at(F.array(*map(F.lit, "!@#$%&*")), (F.col("id") % 7 + 1).cast("int")), F.substring(packed, 20, 4))
    plain = F.element_at(F.array(*map(F.lit, PLAIN)), (F.crc32(digest) % len(PLAIN) + 1).cast("int"))

    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.crc32(digest) % len(DICTIONARY) + 1).cast("int"))

    def line(*parts: str | Column) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    secret = [
        line('token = "', hexes, '" and more'),
        line("password=", F.substring(hexes, 1, 16), " follows"),
        line("api_key: '", keys, "'"),
        line("Authorization: Bearer ", packed),
        line("some words AKIA", upper, " and more words"),
        line("AKIA", upper),
        line("export GITHUB_TOKEN=ghp_", keys),
        line('"client_secret": "', F.substring(hexes, 3, 32), '",'),
        line("the access key is ", keys),
        line("SECRET ", F.substring(digest, 1, 64)),
        line("some words AKIA", letters, " and more words"),
        line('password = "', marked, '"'),
        line("password: ", marked, " follows"),
        line("DB_PASSWORD=", F.substring(packed, 3, 10)),
        line("postgres://admin:", marked, "@db.example.org/orders"),
        line("mysql://shop:", F.lower(short), "4", word, "@db.example.org:3306/orders"),
        line("see redis://:", F.substring(packed, 3, 12), "@cache:6379 for it"),
        line("-----BEGIN RSA PRIVATE KEY-----\n", packed, "\n", keys, "\n-----END RSA PRIVATE KEY-----"),
    ]
    harmless = [
        line("password: ", plain),
        line('token = "', plain, '"'),
        line("tokens: ", F.substring(number, 1, 4), " in all"),
        line("token_url: https://login.example.org/", plain),
        line("commit ", hexes, " fixes the build"),
        line("postgres://user:", plain, "@localhost/test"),
        line("some words ", hexes, " and more words"),
        line("assets/", word, "/", word, "-", F.substring(hexes, 1, 10), ".min.css"),
        line("sha256:", F.substring(digest, 1, 64)),
        line("checksum = ", F.substring(hexes, 1, 32)),
        line("paid with card ", F.substring(number, 1, 16), " today"),
        line("some words ", F.substring(number, 1, 16), " and more words"),
        line("https://news.example.org/article-", F.substring(number, 1, 8), "-about-the-house"),
        line('token = "your_token_goes_here_', F.substring(number, 1, 2), '"'),
        line("password: example-password-", F.substring(number, 1, 4)),
        line("see image_", F.substring(number, 1, 8), "_the_product_photo for it"),
        line("id ", F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
    ]
    lines = F.array(*secret, *harmless)
    kind = (F.col("id") % (len(secret) + len(harmless))).cast("int")
    folder = F.when(F.col("id") % 7 == 0, "tests/example.cfg").otherwise("src/settings.cfg")
    return spark.range(size).select(folder.alias("path"), lines[kind].alias("text"), (kind < len(secret)).alias("secret"))


def train(findings: DataFrame, seed: int = 11) -> PipelineModel:
    """A forest trained on labelled lines: path, text and secret, which holds for every candidate of the line."""
    rows = findings.select(F.struct("secret").alias("doc_id"), "path", "text")
    rows = measured(candidates(rows, F.col("path"))).withColumn("label", F.col("doc_id.secret").cast("double"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def judged(docs: DataFrame, model: PipelineModel, path: str = "source", least: float = 0.5) -> DataFrame:
    """Every candidate of every text with the forest's score: candidates' columns, score and secret."""
    scored = model.transform(measured(candidates(docs, F.col(path))))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "path", "finding", "value", "before", "score", (F.col("score") >= least).alias("secret"))


def secret_findings(docs: DataFrame, model: PipelineModel, path: str = "source", key: str | None = None) -> DataFrame:
    """A report of all candidates that never repeats a secret.

    Returns doc_id, finding, length, value_sha256, preview (the first four
    characters), score and secret, one row for each candidate string. Null and
    empty texts have none; rows that repeat a doc_id are reported each.

    Values of under 16 characters have no preview. Their digest would be as easy
    to guess as they are, so it is null unless the caller gives a secret
    ``key``, which is then put before every value that is hashed.
    """
    long = F.length("value") >= 16
    digest = F.sha2("value", 256) if key is None else F.sha2(F.concat(F.lit(key), "value"), 256)
    return judged(docs, model, path).select(
        "doc_id",
        "finding",
        F.length("value").alias("length"),
        F.when(long | F.lit(key is not None), digest).alias("value_sha256"),
        F.when(long, F.left("value", F.lit(4))).alias("preview"),
        "score",
        "secret",
    )


def without_secrets(docs: DataFrame, model: PipelineModel, path: str = "source") -> DataFrame:
    """``docs`` with every secret in a text replaced by a mark; all rows and columns stay.

    Only rows that are equal in doc_id and text share their secrets.
    """
    # Whole rows travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rows = rows.withColumn("owner", F.xxhash64("row.doc_id", "row.text"))
    texts = rows.select(F.col("owner").alias("doc_id"), F.col("row.text").alias("text"), F.col("row")[path].alias(path))
    # A short value may be an ordinary word elsewhere, so it goes only after the characters it was found behind.
    length = F.length("value")
    kept = F.when(length < 16, F.col("before")).otherwise("")
    secret = F.struct((F.length(kept) > 0).alias("placed"), length.alias("size"), kept.alias("kept"), "value")
    found = judged(texts, model, path).filter("secret").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_set(secret).alias("secrets"))
    rows = rows.join(found, "owner", "left")
    # Placed ones first, while what stands before them is whole; then longest first, as one secret may lie within another.
    clean = F.aggregate(
        F.sort_array("secrets", asc=False),
        F.col("row.text"),
        lambda text, x: F.replace(text, F.concat(x["kept"], x["value"]), F.concat(x["kept"], F.lit(REMOVED))),
    )
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
