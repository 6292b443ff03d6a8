"""Find credentials in texts with built-in SQL functions only.

Known forms are found by pattern. Other secrets are long strings that look
random: some window of 20 characters has the Shannon entropy, and changes as
often between small letters, capitals, digits and signs, as random strings of
its alphabet do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name

#: Kind, pattern, the group that must have a length, and that length.
KNOWN_FORMS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: A hex run this long starts a scan for hex strings; shorter runs can't be secrets.
_RARE = {"hex": r"[0-9a-f]{24}"}

WINDOW = 20
#: Strings judged by their windows.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Parts of 200 characters, which keep the work on long strings linear. They overlap by 19, so each window lies in one.
PARTS = r"(?s)(?=(.{20,200})).{1,181}"
#: Looks of a window: groups of characters of which it has some, characters that it has not, and the bits a character
#: and runs of one kind of character that it then needs. Characters stand for their kind in ``SHAPES``. The first match
#: counts. Of random windows of these looks, about 1% have fewer bits and about 1% fewer runs. Windows of other looks,
#: which names and paths have too, need more bits than those reach.
CLASSES = (
    (("0", "hH"), "aA-", 2.88, 4),
    (("0", "ha"), "HA-", 3.34, 4),
    (("0", "HA"), "ha-", 3.34, 2),
    (("0", "ha", "HA"), "", 3.64, 8),
    ((), "", 4.0, 1),
)
#: Characters and what stands for them: hexadecimal and other letters, small and capital, digits and signs.
SHAPES = {"abcdef": "h", "ghijklmnopqrstuvwxyz": "a", "ABCDEF": "H", "GHIJKLMNOPQRSTUVWXYZ": "A", "0123456789": "0", "+/_=-": "-"}
RUN = r"[ha]+|[HA]+|0+|-+"

#: Parts of strings that are random by design but not secret: UUIDs, checksums with their name, and words with an
#: alphabet or a placeholder. What stands beside them is judged without them.
ALLOWED = (
    r"(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])",
    r"(?i)(?<![0-9a-z])(md5[-_=][0-9a-z+/]{22}==|sha1[-_=][0-9a-z+/]{27}=|sha256[-_=][0-9a-z+/]{43}="
    r"|sha384[-_=][0-9a-z+/]{64}(?![0-9a-z+/])|sha512[-_=][0-9a-z+/]{86}==|(sha(1|256|384|512)|md5)[-_=][0-9a-z]+)",
    r"(?i)(?<![0-9a-z])[0-9a-z]*(abcdefghij|0123456789|example|placeholder|x{8})[0-9a-z]*",
)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def _matches(text: Column, pattern: str, rank: int, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches, leftmost first; those whose group is shorter than ``least`` are left out."""

    def spans(parts: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            found = F.get(parts["found"], i)
            start = done["at"] + F.length(F.get(parts["before"], i))
            end = start + F.length(found)
            span = F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                found.alias("found"),
            )
            more = F.when(F.length(F.get(parts["sized"], i)) >= least, F.concat(done["spans"], F.array(span)))
            return F.struct(end.alias("at"), more.otherwise(done["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts["found"]) - 1), start, step, lambda done: done["spans"])

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("sized"),
        F.split(text, pattern, -1).alias("before"),
    )
    # The array of one struct makes Spark run the patterns once, not again for each match.
    found = F.get(F.transform(F.array(parts), spans), 0)
    return F.when(text.rlike(_RARE.get(kind, pattern)), found).otherwise(F.array().cast(_SPANS))


def _over_windows(text: Column, window: int, judge: Callable[[Column, Column, Column], Column], start: Column) -> Column:
    """The greatest of ``start`` and ``judge(bits, shape, runs)`` over all windows of a string.

    The window slides by one character at a time. Its sum of ``n * log2(n)``
    over the counts ``n`` of its characters changes only by those of the
    character that leaves and the one that enters, and its runs only at its ends.
    """
    known = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    sources, kinds = "".join(SHAPES), "".join(kind * len(group) for group, kind in SHAPES.items())

    def count(part: Column, character: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, character, F.lit("")))

    def scan(string: Column) -> Column:
        text, shape = string["text"], string["shape"]

        def differ(i: Column) -> Column:
            """Whether the character after place ``i`` is of another kind."""
            return (F.lower(F.substring(shape, i, F.lit(1))) != F.lower(F.substring(shape, i + 1, F.lit(1)))).cast("int")

        def slide(state: Column, i: Column) -> Column:
            bits = F.lit(math.log2(window)) - state["sum"] / window
            best = F.greatest(state["best"], judge(bits, F.substring(shape, i, F.lit(window)), state["runs"]))
            stay = F.substring(text, i + 1, F.lit(window - 1))
            out, new = count(stay, F.substring(text, i, F.lit(1))), count(stay, F.substring(text, i + window, F.lit(1)))
            change = F.get(known, out) - F.get(known, out + 1) + F.get(known, new + 1) - F.get(known, new)
            runs = state["runs"] - differ(i) + differ(i + window - 1)
            return F.struct((state["sum"] + change).alias("sum"), runs.alias("runs"), best.alias("best"))

        first = F.substring(text, 1, window)
        total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + F.get(known, count(first, c)))
        runs = F.size(F.regexp_extract_all(F.substring(shape, 1, window), F.lit(RUN), F.lit(0)))
        state = F.struct(total.alias("sum"), runs.alias("runs"), start.alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.length(text) - window + 1), state, slide, lambda done: done["best"])

    # The array of one struct makes Spark find the shape once, not again for each window.
    return F.get(F.transform(F.array(F.struct(text.alias("text"), F.translate(text, sources, kinds).alias("shape"))), scan), 0)


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Bits per character in the most random window of a string of at least ``window`` characters."""
    return _over_windows(text, window, lambda bits, shape, runs: bits, F.lit(0.0))


def _is_random(bits: Column, shape: Column, runs: Column) -> Column:
    def some(kinds: str) -> Column:
        return reduce(or_, [shape.contains(k) for k in kinds], F.lit(False))

    enough = F.lit(False)
    for present, absent, least_bits, least_runs in reversed(CLASSES):
        looks = reduce(and_, [some(kinds) for kinds in present], ~some(absent))
        enough = F.when(looks, (bits >= least_bits) & (runs >= least_runs)).otherwise(enough)
    return enough


def _apart(candidates: Column, taken: Column) -> Column:
    """The parts of candidates that no ``taken`` span covers, if they are long enough for a window.

    Candidates do not overlap. All spans are passed once in the order of their
    starts: a taken one ends the open part of a candidate and may start another.
    """

    def part(open_part: Column, end: Column) -> Column:
        span, start = open_part["span"], open_part["at"]
        end = F.least(end, span["end"])
        rest = F.struct(
            start.alias("start"),
            span["rank"].alias("rank"),
            end.alias("end"),
            span["kind"].alias("kind"),
            F.substring(span["found"], start - span["start"] + 1, end - start).alias("found"),
        )
        return F.when(end - start >= WINDOW, F.array(rest)).otherwise(F.array().cast(_SPANS))

    def step(done: Column, span: Column) -> Column:
        is_candidate = span["kind"] == "entropy"
        at = F.when(is_candidate, F.greatest(done["covered"], span["start"])).otherwise(F.greatest(done["at"], span["end"]))
        return F.struct(
            at.alias("at"),
            F.when(is_candidate, span).otherwise(done["span"]).alias("span"),
            F.when(is_candidate, done["covered"]).otherwise(F.greatest(done["covered"], span["end"])).alias("covered"),
            F.concat(done["parts"], part(done, span["start"])).alias("parts"),
        )

    nothing = F.struct(*[F.lit(0).alias(c) for c in ("start", "rank", "end")], F.lit("").alias("kind"), F.lit("").alias("found"))
    start = F.struct(F.lit(0).alias("at"), nothing.alias("span"), F.lit(0).alias("covered"), F.array().cast(_SPANS).alias("parts"))
    spans = F.array_sort(F.concat(taken, candidates))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["parts"], part(done, done["span"]["end"])))


def _harmless(span: Column, allowed: Sequence[str]) -> Column:
    """Where a span has parts that ``allowed`` patterns match."""

    def moved(part: Column) -> Column:
        return part.withField("start", part["start"] + span["start"]).withField("end", part["end"] + span["start"])

    parts = [_matches(span["found"], pattern, 0, "allowed") for pattern in allowed]
    return F.transform(F.concat(F.array().cast(_SPANS), *parts), moved)


def _looks_random(found: Column) -> Column:
    parts = F.regexp_extract_all(found, F.lit(PARTS), F.lit(1))
    some = F.exists(parts, lambda part: _over_windows(part, WINDOW, _is_random, F.lit(False)))
    return F.when(found.rlike("[0-9]") & found.rlike("[A-Za-z]"), some).otherwise(False)


def find_secrets(
    documents: DataFrame, name: str = "secrets", text_column: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """Add ``name``: the secrets of each text as structs of ``start``, ``rank``, ``end``, ``kind`` and ``found``.

    Positions count characters from 0, ends are exclusive, and spans are in
    order of start and rank. Kinds are those of ``KNOWN_FORMS`` and
    ``entropy``, which never overlaps them or what ``allowed`` patterns match.
    A null or empty text has no secrets. Rows and other columns stay as they are.
    """
    known, random = free_name(documents, "known_forms"), free_name(documents, "random_strings")
    text = F.coalesce(F.col(text_column), F.lit(""))
    forms = [_matches(text, p, rank, kind, group, least) for rank, (kind, p, group, least) in enumerate(KNOWN_FORMS)]
    found = documents.withColumn(known, F.concat(*forms))
    found = found.withColumn(random, _matches(text, CANDIDATE, len(KNOWN_FORMS), "entropy"))
    harmless = F.flatten(F.transform(random, lambda s: _harmless(s, allowed)))
    apart = F.when(F.size(random) > 0, _apart(F.col(random), F.concat(known, harmless)))
    apart = F.filter(F.coalesce(apart, F.array().cast(_SPANS)), lambda s: _looks_random(s["found"]))
    return found.withColumn(name, F.array_sort(F.concat(F.col(known), apart))).drop(known, random)


def redact_secrets(documents: DataFrame, text_column: str = "text", mark: str = "[secret]", **options) -> DataFrame:
    """All documents, with ``mark`` in place of each secret. Other columns stay as they are."""
    name = free_name(documents, "secrets")
    found, text = find_secrets(documents, name, text_column, **options), F.col(text_column)

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        text_so_far = F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(mark)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text_so_far.otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def with_rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    clean = F.when(F.size(name) > 0, F.aggregate(F.col(name), start, step, with_rest)).otherwise(text)
    return found.withColumn(text_column, clean).drop(name)


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secrets_report(spark, root: str) -> DataFrame:
    """Where every document has secrets, by kind."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = [F.size(F.filter("secrets", _of_kind(k))) for k, *_ in KNOWN_FORMS]
    return found.select(
        "doc_id",
        *[n.cast("long").alias(f"n_{k}") for n, (k, *_) in zip(kinds, KNOWN_FORMS, strict=True)],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
