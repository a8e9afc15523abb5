"""Find and redact credentials in text with SQL functions alone.

Known shapes (assignments of passwords and tokens, access key ids, long hexadecimal
strings) are found by pattern. Other long tokens are put to a battery of randomness tests:
chi-squared uniformity over the alphabet of their inferred encoding, runs above and
below the middle of that alphabet, and correlation of neighbouring symbols. Keys look
random, names and paths do not. Which tokens count as not random is decided over the
whole corpus with a bound on false discoveries, separately by token length, because
short tokens give the tests less to go by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Kinds in the order in which spans at the same place are listed.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
KINDS = [*PATTERNS, "random"]
ASSIGNED_CHARACTERS = 6
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
LENGTH_CLASSES = (32, 48, 96)
# P-values are counted in bins of a tenth of a power of ten.
_BINS = 400

_SPANS = "array<struct<start: int, end: int, value: string>>"
# Matches with the text between them, added up to places. An appended array is copied, so hits are collected in
# blocks, which keeps the time in proportion to the text.
_HITS = """
if({text} rlike {pattern},
  element_at(transform(
    array(arrays_zip(regexp_extract_all({text}, {pattern}, 0), regexp_extract_all({text}, {pattern}, {group}),
                     transform(split({text}, {pattern}, -1), g -> length(g)))),
    found -> aggregate(
      sequence(1, size(found), 128),
      named_struct('at', 0, 'blocks', cast(array() as array<{spans}>)),
      (b, first) -> element_at(transform(
        array(aggregate(
          slice(found, first, 128),
          named_struct('at', b.at, 'hits', cast(array() as {spans})),
          (s, h) -> if(h.`0` is null, s, named_struct(
            'at', s.at + h.`2` + length(h.`0`),
            'hits', array_append(s.hits, named_struct(
              'start', s.at + h.`2`, 'end', s.at + h.`2` + length(h.`0`), 'value', h.`1`)))))),
        s -> named_struct('at', s.at, 'blocks', array_append(b.blocks, s.hits))), 1),
      b -> flatten(b.blocks))), 1),
  cast(array() as {spans}))
"""

_RANKED = "array<struct<start: int, rank: int, end: int>>"

# Each step turns the array ``hits`` of the step before into the next one. ``known`` tokens hold a key id or a long hexadecimal string.
_ENCODED = """
transform(filter(hits, h -> h.value rlike '[0-9]' and h.value rlike '[A-Za-z]'), h -> named_struct(
  'start', h.start, 'end', h.end, 'known', h.value rlike 'AKIA[A-Z0-9]{16}|[0-9a-f]{24}', 'value', translate(h.value, '-_', '+/'), 'alphabet',
  case when h.value rlike '^[0-9a-f]+$' then '0123456789abcdef'
       when h.value rlike '^[0-9A-F]+$' then '0123456789ABCDEF'
       when h.value rlike '^[A-Z2-7]+$' then 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'
       else 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/' end))
"""
_SYMBOLS = """
transform(hits, h -> named_struct(
  'start', h.start, 'end', h.end, 'known', h.known, 'n', length(h.value), 'k', length(h.alphabet),
  'x', transform(split(h.value, ''), c -> locate(c, h.alphabet))))
"""
_STATISTICS = """
transform(hits, h -> named_struct(
  'start', h.start, 'end', h.end, 'known', h.known, 'n', h.n,
  'uniform', (h.k / h.n * aggregate(array_distinct(h.x), 0D,
        (s, c) -> s + power(size(filter(h.x, y -> y = c)), 2)) - h.n - (h.k - 1))
      / sqrt(2D * (h.k - 1) * (h.n - 1) / h.n),
  'runs', abs(2 * aggregate(sequence(1, h.n - 1), 0,
        (s, i) -> s + if((h.x[i] > h.k / 2) = (h.x[i - 1] > h.k / 2), 0, 1)) - (h.n - 1)) / sqrt(h.n - 1),
  'serial', abs(aggregate(sequence(1, h.n - 1), 0D,
        (s, i) -> s + (h.x[i] - (h.k + 1) / 2D) * (h.x[i - 1] - (h.k + 1) / 2D)))
      / ((h.k * h.k - 1) / 12D) / sqrt(h.n - 1)))
"""
# Fisher's method: the sum of three -ln(p) of true hypotheses has a gamma distribution.
_EVIDENCE = """
transform(hits, h -> named_struct(
  'start', h.start, 'end', h.end, 'known', h.known, 'n', h.n, 'x', -ln({uniform}) - ln(2 * {runs}) - ln(2 * {serial})))
"""
_COMBINED = """
transform(hits, h -> named_struct(
  'start', h.start, 'end', h.end, 'known', h.known, 'n', h.n, 'p', exp(-h.x) * (1 + h.x + h.x * h.x / 2)))
"""


def _quote(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hits(text: str, pattern: str, group: int = 0) -> str:
    """SQL for the leftmost matches that don't overlap: start, end (code points), value."""
    return _HITS.format(text=f"`{text}`", pattern=_quote(pattern), group=group, spans=_SPANS)


def _tail(z: str) -> str:
    """SQL for the probability of a standard normal value above ``z``, to seven digits."""
    t = f"(1 / (1 + 0.2316419D * abs({z})))"
    series = f"{t} * (0.31938153D + {t} * (-0.356563782D + {t} * (1.781477937D + {t} * (-1.821255978D + {t} * 1.330274429D))))"
    upper = f"greatest(exp(-0.5D * {z} * {z}) / sqrt(2 * pi()) * {series}, 1e-30D)"
    return f"if({z} >= 0, {upper}, 1 - {upper})"


def token_tests(text: str) -> Column:
    """Tokens of 20 or more characters with letters and digits in column ``text``.

    An array of start, end, ``known`` (whether it holds a key id or a long hexadecimal string), length ``n`` and ``p``: how likely a random string of the
    token's encoding looks at least as irregular.
    """
    column = _hits(text, TOKEN)
    evidence = _EVIDENCE.format(uniform=_tail("h.uniform"), runs=_tail("h.runs"), serial=_tail("h.serial"))
    for step in (_ENCODED, _SYMBOLS, _STATISTICS, evidence, _COMBINED):
        column = f"element_at(transform(array({column}), hits -> {step}), 1)"
    return F.expr(column)


def _length_class(n: Column) -> Column:
    return sum((F.when(n >= least, 1).otherwise(0) for least in LENGTH_CLASSES), F.lit(0))


def rejection_limits(documents: DataFrame, text: str = "text", level: float = 0.01) -> list[float]:
    """For each length class, the p-value up to which a token counts as not random.

    Benjamini and Hochberg's step-up rule over all tokens of the class: of the tokens set
    aside as not random, a share of ``level`` at most is random. Spark counts p-values in
    bins; only these few counts reach the driver.
    """
    tests = documents.select(F.explode(token_tests(text)).alias("t"))
    place = F.least(F.floor(-10 * F.log10("t.p")), F.lit(_BINS)).cast("int")
    counts = tests.groupBy(_length_class(F.col("t.n")).alias("class"), place.alias("bin")).count().collect()
    limits = []
    for length_class in range(len(LENGTH_CLASSES) + 1):
        bins = {r["bin"]: r["count"] for r in counts if r["class"] == length_class}
        total, below, limit = sum(bins.values()), 0, 0.0
        for place in sorted(bins, reverse=True):
            below += bins[place]
            highest = 10 ** (-place / 10)
            if highest <= level * below / total:
                limit = highest
        limits.append(limit)
    return limits


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets", level: float = 0.01) -> DataFrame:
    """``documents`` with the spans of credentials in column ``into``.

    Spans are structs of ``kind``, ``start`` and ``end`` in code points, end exclusive, sorted by
    start and then in the order of ``KINDS``. Spans of a pattern are leftmost and don't
    overlap within their kind; ``random`` spans don't touch those of the patterns.

    Null and empty texts have an empty array. Rows are neither dropped nor merged, an empty
    table stays empty, and a column that already has the name ``into`` is replaced.
    """
    limits = rejection_limits(documents, text, level)
    known = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        assigned = kind == "assign"
        hits = F.expr(_hits(text, pattern, int(assigned)))
        if assigned:
            hits = F.filter(hits, lambda h: F.length(h["value"]) >= ASSIGNED_CHARACTERS)
        known.append(_ranked(hits, rank))
    found = documents.withColumn(into, F.coalesce(F.concat(*known), F.array().cast(_RANKED)))
    limit = F.array(*map(F.lit, limits))
    tested = _ranked(F.filter(token_tests(text), lambda t: ~t["known"] & (t["p"] > F.get(limit, _length_class(t["n"])))), len(PATTERNS))
    # Of known spans only assignments can touch a token that isn't known itself.
    apart = F.transform(
        F.array(F.filter(into, lambda s: s["rank"] == 0)),
        lambda assigned: F.filter(
            F.coalesce(tested, F.array().cast(_RANKED)),
            lambda t: ~F.exists(assigned, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
        ),
    )
    spans = F.array_sort(F.concat(F.col(into), F.element_at(apart, 1)))
    names = F.array(*map(F.lit, KINDS))
    return found.withColumn(
        into,
        F.transform(spans, lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
    )


def _ranked(hits: Column, rank: int) -> Column:
    return F.transform(
        hits, lambda h: F.struct(h["start"].alias("start"), F.lit(rank).alias("rank"), h["end"].alias("end"))
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: str, secrets: str, mark: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping ``secrets`` spans replaced by ``mark``."""
    return F.expr(
        f"""
        aggregate(`{secrets}`, named_struct('at', 0, 'parts', cast(array() as array<string>)),
          (s, h) -> if(h.end <= s.at, s, named_struct('at', h.end, 'parts',
            if(h.start < s.at, s.parts,
               array_append(s.parts, concat(substr(`{text}`, s.at + 1, h.start - s.at), '{mark}'))))),
          s -> concat(array_join(s.parts, ''), substr(`{text}`, s.at + 1)))
        """
    )


def _digest_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place of the credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(_count("secrets", kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_digest_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _digest_text(F.col("secrets")).alias("spans"),
    )
