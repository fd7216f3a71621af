"""Finding secrets in texts: known shapes, and strings that pass tests of randomness.

Everything here is Spark SQL expressions; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picforge.llm.tables import column, other_columns, read, written

ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
# Kinds in the order in which spans with the same start are listed: the
# pattern, the group that must have a least length, and that length.
KINDS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
# Strings that may be encoded random bytes: long, with letters and digits.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
# Encodings from the narrowest alphabet to the widest, symbols by value.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = [("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
             ("^[A-Z2-7]+$", UPPER + "234567"), ("^[a-z0-9]+$", LOWER + DIGITS),
             ("^[A-Z0-9]+$", UPPER + DIGITS), ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
             ("", UPPER + LOWER + DIGITS + "+/")]
FALSE_DISCOVERY_RATE = 0.05
# Neighbouring letters and digits, and those between which the kind changes as it
# seldom does in words and numbers: capitals that begin a word do not count.
PAIR = "[A-Za-z0-9](?=[A-Za-z0-9])"
CHANGE = "[a-z](?=[A-Z](?![a-z]))|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
# Share of such changes in names made of words and numbers, at most; random
# strings have three times as many in every encoding.
NAME_CHANGES = 0.1
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"


def spans_of(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of ``pattern`` from the left, with their places in code points.

    The text between matches gives the places.  Matches whose ``group`` is
    shorter than ``least`` are dropped after matching.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        value = part["hit"] if group == 0 else F.regexp_extract(part["hit"], pattern, group)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), part["hit"].alias("found"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(F.length(value) >= least, F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                         lambda done: done["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (within 0.3 % of it for z > 0)."""
    a = F.abs(z)
    tail = F.exp(-a * a / 2) / (1.64 * a + F.sqrt(0.76 * a * a + 4))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def name_chance(found: Column) -> Column:
    """How likely a name made of words and numbers would change its kind of character as often."""
    n = F.regexp_count(found, F.lit(PAIR)).cast("double")
    changes = F.regexp_count(found, F.lit(CHANGE)).cast("double")
    rate, share = NAME_CHANGES, changes / F.greatest(n, F.lit(1.0))
    rest = F.greatest(1 - share, F.lit(1e-9))
    bound = F.exp(-n * (share * F.log(F.greatest(share, F.lit(1e-9)) / rate)
                        + rest * F.log(rest / (1 - rate))))

    def step(done: Column, i: Column) -> Column:
        term = done["term"] * (n - i + 1) / i * (rate / (1 - rate))
        return F.struct(term.alias("term"),
                        (done["below"] + F.when(i < changes, term).otherwise(0.0)).alias("below"))

    # The binomial tail; where rounding hides it, the Chernoff bound is lower.
    none = F.pow(F.lit(1 - rate), n)
    tail = 1 - F.aggregate(F.sequence(F.lit(1), F.greatest(changes, F.lit(1.0)).cast("int")),
                           F.struct(none.alias("term"), none.alias("below")), step,
                           lambda done: done["below"])
    return F.when(share <= rate, 1.0).otherwise(F.least(F.greatest(tail, F.lit(1e-12)), bound))


def battery(spans: Column) -> Column:
    """Each span with ``p``: how likely random data would look less random than it does.

    Three tests run on the symbol values under the narrowest encoding that
    holds the string: chi-squared uniformity over equal parts of the
    alphabet, the number of runs above and below its middle, and the
    correlation of neighbours.  ``p`` is the least of the three, times three.
    ``name`` is the chance that a name made of words and numbers looks like it.
    """
    def encoded(span: Column) -> Column:
        plain = F.regexp_replace(span["found"], "=+$", "")
        symbols = F.lit(ALPHABETS[-1][1])
        for pattern, alphabet in reversed(ALPHABETS[:-1]):
            symbols = F.when(plain.rlike(pattern), F.lit(alphabet)).otherwise(symbols)
        return F.struct(span.alias("span"), plain.alias("plain"), symbols.alias("symbols"))

    def valued(x: Column) -> Column:
        size = F.length(x["symbols"])
        values = F.transform(F.regexp_extract_all(x["plain"], F.lit("."), 0),
                             lambda c: (F.instr(x["symbols"], c) - 1).cast("double"))
        return F.struct(x["span"].alias("span"), size.alias("m"), values.alias("v"),
                        F.when(size % 8 == 0, 8).otherwise(9).alias("parts"))

    def measured(x: Column) -> Column:
        v, m, parts = x["v"], x["m"], x["parts"]
        part = F.transform(v, lambda a: F.floor(a * parts / m))
        squares = F.aggregate(F.sequence(F.lit(0), parts - 1), F.lit(0.0), lambda total, k:
                              total + F.pow(F.size(F.filter(part, lambda a: a == k)), F.lit(2.0)))
        upper = F.size(F.filter(v, lambda a: a * 2 >= m)).cast("double")
        neighbours = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1),
                                lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(neighbours, lambda ab: (ab["a"] * 2 >= m) != (ab["b"] * 2 >= m)))
        centre = (m - 1) / 2
        product = F.aggregate(neighbours, F.lit(0.0), lambda total, ab:
                              total + (ab["a"] - centre) * (ab["b"] - centre))
        return F.struct(x["span"].alias("span"), m.alias("m"), parts.alias("parts"),
                        F.size(v).cast("double").alias("n"), squares.alias("squares"),
                        upper.alias("upper"), (changes + 1.0).alias("runs"),
                        product.alias("product"))

    def scored(x: Column) -> Column:
        n, free = x["n"], x["parts"] - 1.0
        chi = F.greatest(x["parts"] * x["squares"] / n - n, F.lit(0.0))
        uneven = ((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free)))
                  / F.sqrt(2 / (9 * free)))
        mean = 2 * x["upper"] * (n - x["upper"]) / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.25)))
        runs = F.abs(x["runs"] - mean - 1) / spread
        serial = F.abs(x["product"]) / ((x["m"] * x["m"] - 1) / 12 * F.sqrt(n - 1))
        least = F.least(upper_tail(uneven), 2 * upper_tail(runs), 2 * upper_tail(serial))
        return F.struct(x["span"].alias("span"), F.least(3 * least, F.lit(1.0)).alias("p"),
                        name_chance(x["span"]["found"]).alias("name"))

    found = spans
    for stage in (encoded, valued, measured, scored):
        found = F.transform(found, stage)
    return found


# Chances are counted in steps of a twentieth of a power of ten, so that the
# table of counts has a fixed size.
STEPS, LAST_STEP = 20, 600


def step_of(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * STEPS), F.lit(LAST_STEP))


def length_band(span: Column) -> Column:
    """Strings of like length are judged together: long ones show more in each test."""
    return F.floor(F.log2(F.length(span["found"])) * 2)


def rejected(strings: DataFrame, chance: str, rate: float) -> Column:
    """Map from each band of lengths to the step from which on ``chance`` is too small.

    The Benjamini-Hochberg rule over the distinct strings of the band.
    """
    # At most one row per band and step from here on, a few hundred bands' steps in all.
    counts = strings.groupBy("band", F.col(chance).alias("step")).agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    limits = {r["band"]: r["step"] for r in counts.withColumns({
        "least": F.sum("n").over(band.orderBy(F.desc("step"))), "all": F.sum("n").over(band)})
        .where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= rate * F.col("least") / F.col("all"))
        .groupBy("band").agg(F.min("step").alias("step")).collect()} or {-1: 0}
    return F.create_map(*[F.lit(x) for item in limits.items() for x in item])


def with_secret_spans(docs: DataFrame, text: str = "text", keep_text: bool = True,
                      rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add ``spans``: the secrets in each whole text, in order of their start.

    Passwords and tokens after a keyword, access keys and long hex strings
    are found by shape.  Another long string of letters and digits counts as a
    secret if it is shown not to be a name made of words and numbers, and the
    test battery does not show that it is not random either.  Both are decided
    under the Benjamini-Hochberg rule within each band of lengths, over the
    distinct strings of the whole table: of those shown not to be names, at
    most the share ``rate`` is expected to be names after all.

    A null or empty text has an empty array.  Repeated rows are all kept.  The
    text itself is left out if ``keep_text`` is false.
    """
    whole = F.coalesce(column(text), F.lit(""))
    known = F.concat(*[spans_of(whole, kind, rank, *rule)
                       for rank, (kind, rule) in enumerate(KINDS.items())])
    strings = spans_of(whole, RANDOM, len(KINDS), ENCODED, 0, 20)
    kept = other_columns(docs, ["spans"] + ([] if keep_text else [text]))
    found = docs.select(*[column(c) for c in kept], known.alias("__known"),
                        strings.alias("__strings"))
    new = F.filter("__strings", lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
                   & ~F.exists("__known", lambda k: (k["start"] < s["end"])
                               & (s["start"] < k["end"])))
    tested = written(found.select(*[column(c) for c in kept], "__known",
                                  battery(new).alias("__tested")), "secrets")

    strings = written(tested.select(F.explode("__tested").alias("t")).select(
        F.col("t.span.found").alias("found"), length_band(F.col("t.span")).alias("band"),
        step_of(F.col("t.p")).alias("p"), step_of(F.col("t.name")).alias("name")).distinct()
        .drop("found"), "strings")
    never = F.lit(LAST_STEP + 1)
    not_random, not_name = rejected(strings, "p", rate), rejected(strings, "name", rate)
    random = F.transform(F.filter("__tested", lambda t: (
        step_of(t["p"]) < F.coalesce(F.element_at(not_random, length_band(t["span"])), never))
        & (step_of(t["name"]) >= F.coalesce(F.element_at(not_name, length_band(t["span"])), never))),
        lambda t: t["span"])
    return tested.select(
        *[column(c) for c in kept], F.array_sort(F.concat("__known", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans give one mark."""
    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark)))
            .otherwise(done["text"]).alias("text"))

    rebuilt = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                          lambda done: F.concat(done["text"], F.substring(
                              text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, all places, and their digest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_secret_spans(docs, keep_text=False)
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
             for kind in KINDS}
    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[c.alias(name) for name, c in count.items()],
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
