"""All credentials here are made up for the tests."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from feedlens.llm.secrets import find_secrets, redact_secrets, window_entropy

HEX = "0123456789abcdef01234567"
KEY = "q7Gh2Kd9Lm3Zx8Vb4Nc1Wp6"
TEXTS = {
    "Password: abc": [],
    'é api-key api_key = "abcdef" ': [("assign", 10, 27)],
    f"TOKEN={HEX}": [("assign", 0, 30), ("hex", 6, 30)],
    "AKIA" + "B" * 15 + " AKIA" + "C" * 16: [("access", 20, 40)],
    f"see {KEY} there": [("entropy", 4, 27)],
    f"AKIA{'C' * 16}/{KEY}": [("access", 0, 20), ("entropy", 20, 44)],
    f"{KEY}-{HEX}_{KEY}": [("entropy", 0, 24), ("hex", 24, 48), ("entropy", 48, 72)],
    f"/srv/example/{KEY}": [("entropy", 12, 36)],
    f"123e4567-e89b-12d3-a456-426614174000/{KEY}": [("entropy", 36, 60)],
    f"sha256-{'q7Gh2Kd9Lm3' * 3}Zx8Vb4+c1/=": [],
    "key_example1q7Gh2Kd9Lm3Zx8Vb4": [],
    "id 123e4567-e89b-12d3-a456-426614174000": [],
    "an/ordinary/path/of/words/with/1/number": [],
    "": [],
    None: [],
}


def test_spans(spark, documents):
    docs = documents(list(TEXTS)).withColumn("known_forms", F.lit("own column"))
    found = find_secrets(docs).orderBy("doc_id")
    assert found.columns == [*docs.columns, "secrets"]
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()] == list(TEXTS.values())


def test_redaction_merges_overlaps(spark, documents):
    docs = documents([f"a TOKEN={HEX} b {KEY}", "plain", None])
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] b [secret]", "plain", None]
    assert redact_secrets(docs.limit(0)).count() == 0


def test_random_strings_of_every_alphabet_are_found(spark):
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {
        "hex": digits + "ABCDEF",
        "small": small + digits,
        "base32": small.upper() + "234567",
        "mixed": small + small.upper() + digits,
        "base64": small + small.upper() + digits + "+/",
    }
    draw = random.Random(3)
    rows = [
        (name, n, "".join(draw.choices(letters, k=n)))
        for name, letters in alphabets.items()
        for n in (20, 24, 32)
        for _ in range(1000)
    ]
    found = find_secrets(spark.createDataFrame(rows, "alphabet string, length int, text string"))
    shares = found.groupBy("alphabet", "length").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()
    least = {20: 0.94, 24: 0.965, 32: 0.985}
    assert len(shares) == 15
    assert [r for r in shares if r.share < least[r.length]] == []


def test_long_strings_are_found_whole(spark, documents):
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    long, key = "".join(draw.choices(letters, k=210)), "".join(draw.choices(letters, k=26))
    path = "some/plain/words/" * 11
    texts = [f"a {long} b", *(f"a {path[:n]}/{key} b" for n in range(170, 187)), "a " + path * 50 + "1 b"]
    redacted = [r.text for r in redact_secrets(documents(texts)).orderBy("doc_id").collect()]
    assert redacted == ["a [secret] b"] * 18 + texts[-1:]


def test_sliding_entropy_equals_counting_each_window(spark):
    texts = [KEY, "a" * 30, "ab" * 15 + KEY, "0123456789" * 3, "x" * 20]

    def bits(part):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(part).values())

    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", window_entropy(F.col("text")).alias("bits")).collect():
        assert abs(row.bits - max(bits(row.text[i : i + 20]) for i in range(len(row.text) - 19))) < 1e-9
