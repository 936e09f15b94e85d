"""Secrets in texts: patterns propose candidates, and a random forest removes false positives.

Candidates are quoted values, unquoted values after ``:`` or ``=``, passwords
in web addresses, and long runs of letters and digits. The
forest judges each by its length, its changes between kinds of character, how
much of it dictionary words cover, the path it comes from, and the words
before it. It is trained on labelled findings: text snippets with a path and
whether the candidate in them is a secret. :func:`example_findings` makes a
starting set from public key formats and common false positives; a team adds
its own reviewed findings to it.

Results name positions and a hash, never the secret itself. Null texts count
as empty and have no findings; a null path gives no hint. Empty tables give
empty results; repeated rows are scanned alike.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from circlegraph.llm.texts import split_matches, stored

#: A value in quotes (a name before a colon is none), the password in ``://user:password@``, an unquoted value after an assignment sign (an address is
#: searched further instead), the content of a tag, the value of the option ``-p``, or a long run of the characters that
#: keys are written in. Each part starts only where the one before it cannot have been read already, so the time stays linear.
CANDIDATE = re.compile(r"""(?<=["'])[^"'\s:=,][^"'\s]{2,}(?=["'](?!\s{0,3}:))
    |://[^\s:/@"']*:([^\s/"']+)@
    |(?<![:=])[:=]++>?(?!//)[ \t]*+(?![A-Za-z][A-Za-z0-9+.-]*+://)([^\s"'.,;:)\]}>](?:[^\s"']*[^\s"'.,;:)\]}>])?)
    |(?<=>)([^<>\s"']{3,})(?=</)
    |(?<=\s-p)([^\s"'-][^\s"']{5,})
    |[A-Za-z0-9+/_.-]{16,}(?:={1,2}(?![^\s"',;&)\]}>]))?""", re.VERBOSE)
#: Quoted values shorter than this, and tags, are candidates only after the name of a secret.
SHORT = 8
#: Characters before a candidate whose words count as its neighbours.
BEFORE = 40

SECRET_WORDS = re.compile(r"(?i)key|secret|token|passw|pwd|credential|auth(?!or)|bearer|private|\s-p$")
NAMED = re.compile(r"""(?i)(?:key|secret|token|passw\w*|pwd|passphrase)(?:["']?\s{0,3}[:=]>?\s{0,3}["']|>)$""")
ASSIGNED = re.compile(r"""(?:[:=]>?\s*["']?|<[\w:.-]+>|\s-p)$""")
OTHER_WORDS = re.compile(r"(?i)commit|sha-?\d|md5|checksum|digest|hash|etag|revision|uuid|guid|version|build|image|file|url|http|@")
HARMLESS_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|docs?\b")
DICTIONARY = re.compile(
    "(?i)about|access|account|admin|after|article|before|block|change|class|client|code|color|config|content|count|"
    "data|default|demo|dummy|enter|error|example|fake|file|first|function|group|header|here|home|html|http|image|index|"
    "info|insert|item|last|list|local|login|mail|main|model|name|next|node|number|object|page|part|password|place|"
    "product|query|replace|report|request|response|result|sample|section|server|service|start|status|string|style|"
    "table|test|text|this|time|title|token|type|update|user|value|version|view|window|word|world|your|com|net|org|www"
)
FEATURES = ("length", "changes", "digits", "upper", "distinct", "covered", "harmless_path", "secret_before", "other_before", "assigned", "login")
MASK = "[secret]"

_KINDS = bytes(1 if 48 <= b <= 57 else 2 if 97 <= b <= 122 else 3 if 65 <= b <= 90 else 0 for b in range(256))


def features(value: str, before: str, path: str) -> list[float]:
    n = len(value)
    kinds = value.encode("ascii", "replace").translate(_KINDS)
    return [
        float(min(n, 200)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count(1) / n,
        kinds.count(3) / n,
        len(set(value)) / min(n, 64),
        sum(len(m) for m in DICTIONARY.findall(value)) / n,
        float(bool(HARMLESS_PATHS.search(path))),
        float(bool(SECRET_WORDS.search(before))),
        float(bool(OTHER_WORDS.search(before))),
        float(bool(ASSIGNED.search(before))),
        float(bool(re.search(r"://[^\s:/@]*:$", before))),
    ]


def candidates(docs: DataFrame, keep: str, text_col: str, path_col: str | None) -> DataFrame:
    """``keep, start, end, value_hash`` and the features of every candidate in every text."""
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    slim = docs.select(F.col(keep), F.col(text_col).cast("string").alias("_text"), F.coalesce(path, F.lit("")).alias("_path"))
    schema = StructType([slim.schema[0], *StructType.fromDDL(
        "start int, end int, value_hash string, " + ", ".join(f"{f} double" for f in FEATURES))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, (text, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                for m in CANDIDATE.finditer(text or ""):
                    start, end = m.span(m.lastindex or 0)
                    value, before = text[start:end], text[max(0, start - BEFORE) : start]
                    placed = m.lastindex or before[-1:] in ("'", '"')
                    if (m.lastindex == 3 or placed and not m.lastindex and len(value) < SHORT) and not NAMED.search(before):
                        continue
                    if placed or (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
                        at.append(i)
                        digest = hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:16]
                        rows.append([start, end, digest, *features(value, before, path)])
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *columns], schema=arrow)

    return slim.mapInArrow(run, schema)


def example_findings(spark: SparkSession, n: int = 4000, seed: int = 1) -> DataFrame:
    """``text, path, secret``: ``2 * n`` made-up findings, half of them secrets, in public formats."""
    r = random.Random(seed)
    text = lambda chars, size: "".join(r.choices(chars, k=size))
    hexa, alnum, upper = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    words = "the on of page order note new report client server open water house under light value".split()
    prose = lambda k: " ".join(r.choices(words, k=k))
    names = ("api_key", "apiKey", "secret", "token", "password", "access_key", "client_secret", "auth_token", "private_key", "passwd")
    others = ("commit", "sha256", "md5", "checksum", "digest", "etag", "revision", "uuid", "image", "build", "file", "version")
    rows = []
    for i in range(n):
        key = r.choice((lambda: text(hexa, r.choice((32, 40, 64))), lambda: text(alnum + "+/", r.randint(20, 64)),
                        lambda: text(alnum, r.randint(16, 40)), lambda: "AKIA" + text(upper, 16), lambda: "ghp_" + text(alnum, 36)))()
        quote, sign = r.choice(('"', "'", '"')), r.choice((" = ", "=", ": "))
        if i % 2:
            bare = key[:4] in ("AKIA", "ghp_") and r.random() < 0.5
            found = key if bare else f"{r.choice(names)}{sign}{quote}{key}{quote}"
        else:
            number = r.randint(1, 9999)
            found = r.choice((
                lambda: f"{r.choice(others)}{r.choice((' ', ': ', ' = '))}{text(hexa, r.choice((32, 40, 64)))}",
                lambda: f"id{sign}{quote}{text(hexa, 8)}-{text(hexa, 4)}-{text(hexa, 4)}-{text(hexa, 12)}{quote}",
                lambda: f"{r.choice(names)}{sign}{quote}{r.choice(('your-token-here', 'xxxxxxxxxxxxxxxx', 'changeme', 'example_password', 'insert-key-here', 'test-value-1234'))}{quote}",
                lambda: f"{r.choice(('http://', 'https://', ''))}www.{r.choice(words)}{number}.example.com/{r.choice(words)}-{r.choice(words)}",
                lambda: f"{number}@mail{number % 10}.example.com",
                lambda: f"{''.join(w.title() for w in r.choices(words, k=4))}{number}",
                lambda: f"{quote}{''.join(r.choices(words, k=3))}{quote}",
                lambda: f"{'-'.join(r.choices(words, k=5))}-{number}.html",
            ))()
        path = r.choice(("src/main.py", "config/settings.yml", "tests/test_login.py", "notes.txt", ""))
        rows.append((f"{prose(r.randint(0, 6))} {found} {prose(r.randint(0, 6))}", path, i % 2))

    # Values without quotes: passwords as people choose them, and what else follows a colon or an equals sign.
    leet = str.maketrans("aeios", "43105")
    paths = ("src/main.py", "config/settings.yml", "notes.txt", "")
    chosen = lambda: r.choice((
        lambda: text(alnum + "!&$#%*", r.randint(8, 16)) + str(r.randint(0, 9)),
        lambda: r.choice(words).title().translate(leet) + r.choice(words) + r.choice("!&$#%-_") + str(r.randint(1, 999)),
        lambda: r.choice(words).title() + r.choice(words).translate(leet).title() + text(alnum, 3),
        lambda: (r.choice(words) + r.choice(words)).translate(leet) + str(r.randint(1, 99)),
    ))()
    short = lambda: r.choice((text(string.ascii_lowercase, r.randint(3, 5)) + str(r.randint(1, 999)), text(alnum + "!&$#%*", r.randint(5, 7)) + str(r.randint(0, 9))))
    people = [text(string.ascii_uppercase, 1) + text("aeioulnrstvky", r.randint(4, 11)) for _ in range(200)]
    keys = (*names, "DB_PASSWORD", "SECRET_KEY", "pwd", "Password")
    for i in range(n):
        sign, scheme = r.choice((": ", "=", " = ")), r.choice(("postgres", "mysql", "redis", "https", "ftp"))
        if i % 2:
            mark = r.choice("\"'")
            found = r.choice((lambda: f"{mark}{r.choice(keys)}{mark}: {mark}{chosen()}{mark}", lambda: f"{r.choice(keys)}{sign}{mark}{short()}{mark}",
                              lambda: "<{0}>{1}</{0}>".format(r.choice(keys), r.choice((chosen, short))()), lambda: f"mysql -u {r.choice(words)} -p{chosen()}",
                              lambda: f"{r.choice(keys)}{sign}{chosen()}", lambda: f"{r.choice(keys)}{sign}{text(alnum, r.randint(16, 40))}",
                              lambda: f"{scheme}://{r.choice(words)}:{r.choice((chosen(), r.choice(('secret', 'water', 'light')).translate(leet)))}@db"))()
        else:
            mark = r.choice("\"'")
            found = r.choice((
                lambda: f"{r.choice(words)}{sign}{r.choice((r.choice(words), r.choice(words).title(), str(r.randint(0, 99999))))}",
                lambda: f"{r.choice(keys)}{sign}{r.choice((r.choice(words), str(r.randint(0, 9999)), 'none', 'null', 'true', 'required', 'changeme', 'password', '********', '<password>'))}",
                lambda: f"{r.choice(keys)}{sign}{r.choice(('config.', 'self.', 'get_', '$', '${', 'os.environ.'))}{r.choice(keys)}",
                lambda: f"{r.choice(words)}{sign}{r.choice(words)}{r.choice('-_/.')}{r.choice(words)}{r.randint(0, 99)}",
                lambda: f"{r.randint(0, 23)}:{r.randint(10, 59)}",
                lambda: f"{r.choice(('author', 'title', 'name', 'city', 'id', 'class'))}{r.choice(('=', ': '))}{mark}{r.choice(people)}{r.randint(1700, 2030)}{mark}",
                lambda: f"{mark}{r.choice(words)}{mark}: {mark}{r.choice(people)}{r.randint(1, 2030)}{mark}",
                lambda: f"<{r.choice(keys)}>{r.choice(('none', 'required', 'changeme', 'true', r.choice(words)))}</{r.choice(keys)}>",
                lambda: f"{r.choice(keys)}{sign}{mark}{r.choice(('none', 'null', 'true', 'secret', 'your', r.choice(words)))}{mark}",
                lambda: f"run -p{r.choice(('rint0', 'ath/to/file', 'rofile', 'arallel', '8080:80', 'ackage-lock'))}",
                lambda: f"{r.choice(others)}{sign}{text(hexa, r.choice((7, 12, 32, 40)))}",
                lambda: f"{scheme}://{r.choice(('user', 'username'))}:{r.choice(('password', 'pass', 'PASSWORD', '****'))}@host",
                lambda: f"{scheme}://{r.choice(words)}:{r.randint(80, 9999)}/{r.choice(words)}",
            ))()
        rows.append((f"{prose(r.randint(0, 6))} {found} {prose(r.randint(0, 6))}", r.choice(paths), i % 2))
    return spark.createDataFrame(rows, "text string, path string, secret int")


def fit_forest(findings: DataFrame, seed: int = 5) -> PipelineModel:
    """Train on labelled findings ``text, path, secret`` (1 or 0)."""
    rows = findings.withColumn("_finding", F.struct("secret"))
    known = candidates(rows, "_finding", "text", "path").select(F.col("_finding.secret").cast("double").alias("secret"), *FEATURES)
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=40, maxDepth=7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known.where("secret is not null"))


def scan_secrets(
    docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None,
    least: float = 0.5,
) -> DataFrame:
    """``id, start, end, value_hash, score`` of every confirmed secret; positions count code points."""
    judged = forest.transform(candidates(docs, id_col, text_col, path_col))
    score = vector_to_array("probability")[1]
    return judged.select(id_col, "start", "end", "value_hash", score.alias("score")).where(F.col("score") >= least)


def mask_secrets(docs: DataFrame, forest: PipelineModel, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """The same rows and columns, with every confirmed secret replaced by ``MASK``.

    Findings are joined back by a hash of text and path, so copies of a text are masked alike. Texts
    that surely hold no secret are not shuffled.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    key = F.xxhash64(F.col(text_col), path)
    places = scan_secrets(docs.select(key.alias("_key"), *{text_col, path_col or text_col}), forest, "_key", text_col, path_col)
    found = stored(places.groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")), "secret-places")
    keyed = docs.select(F.struct("*").alias("_doc"), key.alias("_key"))
    possible, others = split_matches(keyed, found, "_key")
    text = F.col("_doc").getField(text_col)
    step = lambda done, s: F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK)).alias("out"), s["end"].alias("at"))
    masked = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    new = F.when(F.col("_spans").isNull(), text).otherwise(masked)
    changed = possible.join(found.hint("rebalance"), "_key", "left").select(F.col("_doc").withField(f"`{text_col}`", new).alias("_doc"))
    return others.select("_doc").unionByName(changed).select("_doc.*")
