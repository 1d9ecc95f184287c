"""Find secrets in texts: known forms, and other strings that look random.

A string of 20 characters or more with letters and digits is tested against the alphabet
that it seems to be written in. Random keys use all characters evenly, switch between its
halves at random, and no character hints at the next: a chi-squared, a runs and a serial
correlation test check this. Strings that fail are ordinary names, paths or codes.
A key may stand behind a name or in a path, so the parts of a string are tested as well.

Among many random keys some fail by chance. The share of random strings among those that
are set aside as ordinary is held to a false discovery rate, for each alphabet and range
of lengths by itself, since short strings show less and are more common.

A short name can pass the tests by chance too. So each string is also weighed against names
written as the corpus writes: how many times likelier is it under random characters than as
a chain of the letter pairs of all texts? Among ordinary strings this ratio is 1 or less on
average, whatever their length, so a limit on it bounds the share of ordinary strings
among those that are reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.operators.project import with_columns_once
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}=*"
# Each encoding uses some of the separators in its keys; the others end a part.
PARTS = (r"[A-Za-z0-9+/]{20,}=*", r"[A-Za-z0-9_-]{20,}=*", r"[A-Za-z0-9]{20,}=*")
# Words in one case before a key in the same part.
_LEADING_WORDS = r"^(?:(?:[a-z]{3,}+|[A-Z]{3,}+)?+[+/_-])*+"
# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
# Alphabets of common encodings, the narrowest first.
ALPHABETS = {
    "hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "base32": _UPPER + "234567",
    "lower": _DIGITS + _LOWER, "upper": _DIGITS + _UPPER, "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/", "url": _UPPER + _LOWER + _DIGITS + "-_",
}
FALSE_DISCOVERY_RATE = 0.01
# The expected share of ordinary strings among the random ones reported.
FALSE_SECRET_RATE = 0.05
# Tests scores are kept in tenths of a power of ten up to this one.
_SMALLEST = 300
# Evidence is kept in whole powers of two up to this one.
_MOST_BITS = 300
_SEPARATORS = "+/-_"
_CHARACTERS = _LOWER + _UPPER + _DIGITS + _SEPARATORS


def matches(text: Column, pattern: str, least: int = 0) -> Column:
    """``start``, ``end`` and ``text`` of the non-overlapping matches, in code points from 0.

    The text between the matches gives their places. With ``least``, matches whose second
    group is shorter are dropped after matching, so they still keep others from starting in them.
    """
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least else whole
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("out"))

    def add(a: Column, m: Column) -> Column:
        first = a["at"] + F.length(m["gap"])
        end = first + F.length(m["whole"])
        found = F.array(F.struct(first.alias("start"), end.alias("end"), m["whole"].alias("text")))
        kept = F.when(F.length(m["inner"]) >= least, F.concat(a["out"], found)).otherwise(a["out"])
        return F.struct(end.alias("at"), kept.alias("out"))

    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), sizes.alias("inner"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda a: a["out"])).otherwise(start["out"])


def _tail(z: Column) -> Column:
    """About the chance that a normal value is at least ``z`` from 0, on either side."""
    z = F.abs(z)
    return F.exp(-0.717 * z - 0.416 * z * z)


def randomness(token: Column, alphabet: Column) -> Column:
    """The smallest p-value of the three tests, times three: the chance under randomness."""
    n, size = F.length(token).cast("double"), F.length(alphabet).cast("double")
    counts = F.transform(F.split(alphabet, ""), lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    free = size - 1
    chi = F.greatest(squares * size / n - n, F.lit(0.0))
    spread = F.lit(2.0) / (free * 9)
    uneven = (F.cbrt(chi / free) - 1 + spread) / F.sqrt(spread)

    places = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    power = F.aggregate(places, F.lit(0.0), lambda a, x: a + x * x)
    serial = F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x["a"] * x["b"]) / power * F.sqrt(n)
    # Each neighbouring pair switches halves with an even chance.
    switches = F.size(F.filter(pairs, lambda x: (x["a"] > 0) != (x["b"] > 0)))
    runs = (switches - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    return F.least(F.lit(1.0), 3 * F.least(F.when(uneven > 0, _tail(uneven)).otherwise(1.0), _tail(serial), _tail(runs)))


def letter_pairs(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """How often each letter a-z follows another within the words of all texts, in either case."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("w")).groupBy("w").count()
    places = words.where(F.length("w") > 1).select("w", "count", F.explode(F.sequence(F.lit(1), F.length("w") - 1)).alias("i"))
    pairs = places.groupBy(F.substr("w", "i", F.lit(2)).alias("pair")).agg(F.sum("count").alias("n"))
    return {r["pair"]: r["n"] for r in pairs.collect()}  # at most 26 * 26 rows


def name_steps(pairs: dict[str, int]) -> list[float]:
    """Bits of each step from one of ``_CHARACTERS`` to the next in ordinary names.

    Names mostly stay within small letters, capitals, digits or separators, and small letters
    follow a capital as easily as capitals do. Within a word, letters follow each other as in ``pairs``.
    """
    after = {a: sum(pairs.get(a + b, 0) for b in _LOWER) + 26 for a in _LOWER}
    groups = (_LOWER, _UPPER, _DIGITS, _SEPARATORS)
    steps = []
    for a in _CHARACTERS:
        for b in _CHARACTERS:
            one, two = (next(g for g in groups if c in g) for c in (a, b))
            in_word = one == two in (_LOWER, _UPPER) or (one == _UPPER and two == _LOWER)
            if one == _UPPER:
                chance = 0.35 if in_word else 0.15
            else:
                chance = 0.7 if one == two else 0.1
            pair = (a + b).lower()
            chance *= (pairs.get(pair, 0) + 1) / after[pair[0]] if in_word else 1 / len(two)
            steps.append(-math.log2(chance))
    return steps


def evidence(token: Column, alphabet: Column, steps: list[float]) -> Column:
    """Power of two by which ``token`` is likelier as random characters than as a name."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in steps)), ",").cast("array<double>")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_CHARACTERS), c) - 1)
    bits = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                      lambda a, b: F.get(table, a * len(_CHARACTERS) + b))
    as_name = F.aggregate(bits, F.lit(0.0), lambda a, x: a + x)
    return as_name - F.size(bits) * F.log2(F.length(alphabet).cast("double"))


def with_parts(whole: Column) -> Column:
    """A string and its parts of 20 characters or more, without the words that lead to them."""
    def place(part: Column) -> Column:
        rest = F.regexp_replace(part["text"], _LEADING_WORDS, "")
        end = whole["start"] + part["end"]
        return F.struct((end - F.length(rest)).alias("start"), end.alias("end"), rest.alias("text"))

    parts = F.transform(F.concat(*[matches(whole["text"], p) for p in PARTS]), place)
    return F.when(whole["text"].rlike("[+/_-]"), F.array_distinct(F.concat(F.array(whole), parts))).otherwise(F.array(whole))


def candidates(text: Column, steps: list[float]) -> Column:
    """Strings that may be keys: place, family (alphabet and length), ``score`` and ``bits``.

    ``score`` is -10 log10 of the p-value under randomness, ``bits`` the evidence against a name.
    """
    def mixed(m: Column) -> Column:
        return m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]")

    found = F.filter(F.flatten(F.transform(F.filter(matches(text, CANDIDATE), mixed), with_parts)),
                     lambda m: mixed(m) & m["text"].rlike("^[^=]{20}"))

    def test(m: Column) -> Column:
        token = F.regexp_replace(m["text"], "=+$", "")
        name, letters = F.lit(None).cast("string"), F.lit(None).cast("string")
        for encoding, alphabet in reversed(ALPHABETS.items()):
            fits = F.translate(token, alphabet, "") == ""
            name = F.when(fits, encoding).otherwise(name)
            letters = F.when(fits, alphabet).otherwise(letters)
        band = F.floor(F.log2(F.length(token).cast("double")))
        score = F.least(F.lit(_SMALLEST), F.floor(-10 * F.log10(randomness(token, letters) + 1e-30)))
        bits = F.least(F.lit(_MOST_BITS), F.greatest(F.lit(-1), F.floor(evidence(token, letters, steps))))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.concat_ws(" ", name, band.cast("string")).alias("family"),
                        score.cast("int").alias("score"), bits.cast("int").alias("bits"))

    return F.filter(F.transform(found, test), lambda m: m["score"].isNotNull())


def ordinary_scores(found: DataFrame, rate: float) -> dict[str, int]:
    """For each family, the score from which its strings count as ordinary.

    The step-up procedure on the counts of each score: of ``m`` strings, those with a p-value
    of at most ``p`` are set aside if they are ``m * p / rate`` or more.
    """
    counts = found.select(F.explode("_candidates").alias("c")).groupBy("c.family", "c.score").count().collect()
    limits = {}  # the table has a row for each alphabet, power of two and score at most
    for family in {r["family"] for r in counts}:
        own = {r["score"]: r["count"] for r in counts if r["family"] == family}
        total, seen = sum(own.values()), 0
        limits[family] = _SMALLEST + 1
        for score in sorted(own, reverse=True):
            seen += own[score]
            if total * 10 ** (-score / 10) <= rate * seen:
                limits[family] = score
    return limits


def needed_bits(found: DataFrame, rate: float) -> dict[str, int]:
    """For each family, the evidence from which the strings that passed the tests are reported.

    Of ``m`` strings, ``k`` are reported if each is at least ``m / (k * rate)`` times likelier
    as random characters. ``found`` has the strings as ``_candidates``, with ``passed``.
    """
    counts = found.select(F.explode("_candidates").alias("c")).groupBy("c.family", F.when(
        F.col("c.passed"), F.col("c.bits")).alias("bits")).count().collect()
    limits = {}  # the table has a row for each alphabet, power of two and evidence at most
    for family in {r["family"] for r in counts}:
        total = sum(r["count"] for r in counts if r["family"] == family)
        own = {r["bits"]: r["count"] for r in counts if r["family"] == family and r["bits"] is not None}
        seen, limits[family] = 0, _MOST_BITS + 1
        for bits in sorted(own, reverse=True):
            seen += own[bits]
            if bits >= math.log2(total / (seen * rate)):
                limits[family] = bits
    return limits


def of_kind(found: Column, kind: int) -> Column:
    """Spans of one kind, which sort by start, then kind."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def secret_spans(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, key: str = "doc_id",
                 text: str = "text", false_secrets: float = FALSE_SECRET_RATE) -> DataFrame:
    """``key`` and ``spans`` of every text: ``start, kind, end`` in order of start, then kind.

    ``kind`` is the position in ``KINDS``. Random strings that touch a span of a known form
    or lie within another random string are not listed again. Null and empty texts have no spans; repeated rows are each scanned.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[of_kind(found, k) for k, found in enumerate(
        [matches(t, ASSIGN, 6), matches(t, ACCESS), matches(t, HEX)])])
    steps = name_steps(letter_pairs(docs, text))
    scanned = with_columns_once(docs.select(F.col(key).alias("_key"), F.col(text)),
                                {"_known": spans, "_candidates": candidates(t, steps)}).drop(text)
    saved = save_and_reload(docs.sparkSession, scanned, new_run_dir(docs.sparkSession, "secrets"))

    def limit(limits: dict[str, int], family: Column) -> Column:
        return F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])[family]

    ordinary = ordinary_scores(saved, rate)
    if not ordinary:
        return saved.select(F.col("_key").alias(key), F.sort_array("_known").alias("spans"))
    saved = saved.withColumn("_candidates", F.transform("_candidates", lambda c: c.withField(
        "passed", c["score"] < limit(ordinary, c["family"]))))
    needed = needed_bits(saved, false_secrets)
    saved = saved.withColumn("_random", F.filter("_candidates", lambda c: c["passed"] & (
        c["bits"] >= limit(needed, c["family"])) & ~F.exists(
        "_known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))
    outer = F.filter("_random", lambda c: ~F.exists("_random", lambda o: (o["start"] <= c["start"]) & (
        c["end"] <= o["end"]) & (o["end"] - o["start"] > c["end"] - c["start"])))
    return saved.select(F.col("_key").alias(key), F.sort_array(F.concat("_known", of_kind(outer, 3))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each known form, a checksum of their spans, and all spans as text."""
    found = secret_spans(docs, key=key, text=text)
    known = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(key, *map(count, range(3)), F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
