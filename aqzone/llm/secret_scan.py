"""Find secrets in texts by patterns and by the entropy of random-looking strings.

Patterns find passwords and keys that are assigned to a telling name, access keys and
long hexadecimal numbers. Other long strings are candidates of a character class; a
window slides over each, with counts of its characters updated as one enters and one
leaves, and the string is a secret if the Shannon entropy of any window reaches the
limit of its class, unless an allow-list pattern knows it. All is done with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqzone.llm.rows import column, free_name

# Kind, pattern, group whose length counts, and its least length. Kinds are in the order of equal starts.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]++", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
# Candidates by character class: kind, pattern, and least entropy in bits of a window of characters.
WINDOW = 20
CANDIDATES = (
    ("random_hex", r"(?<![A-Za-z0-9+/_=-])(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{20,}+(?![A-Za-z0-9+/_=-])", 3.0),
    ("random_text", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
                    r"[A-Za-z0-9+/_-]{20,}+={0,2}", 3.8),
    # Lower case and digits. Words joined to one number (a year, a version) are common, so they need more entropy
    # than strings with several numbers in them.
    ("random_lower", r"(?<![A-Za-z0-9])(?=[a-z]*+[0-9]++[a-z]++[0-9])[a-z0-9]{20,}+(?![A-Za-z0-9])", 3.3),
    ("random_lower", r"(?<![A-Za-z0-9])(?=[a-z]*+[0-9]++[a-z]*+(?![A-Za-z0-9]))[a-z0-9]{20,}+", 3.8),
    # Upper case and digits, with a letter that hexadecimal numbers lack; base32 may end in padding.
    ("random_upper", r"(?<![A-Za-z0-9])(?=[A-Z]*+[0-9])(?=[0-9A-F]*+[G-Z])[A-Z0-9]{20,}+(?![A-Za-z0-9])={0,6}+", 3.2),
)
# Strings that are random by design but no secrets, or stand in for one.
ALLOWED = (r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|"
           r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^sha(1|256|384|512)-|://")
# Longer strings hold such words by chance.
ALLOWED_LENGTH = 256
MASK = "[secret]"

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, pattern: str, kind: str, rank: int, group: int, keep) -> Column:
    """Places of the pattern's matches, leftmost first and without overlaps, whose ``group`` passes ``keep``.

    The lengths of the matches and of the text between them give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size")))
    pieces = F.zip_with(sizes, values, lambda s, v: F.struct(
        s["gap"].alias("gap"), s["size"].alias("size"), F.coalesce(keep(v), F.lit(False)).alias("kept")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(piece["kept"], F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    # The text is cut only where the pattern occurs at all.
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda s: s["found"])).otherwise(none)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row of an ASCII string."""
    # Entropy is log2(window) - sum(c * log2(c)) / window over the counts c of the window's characters.
    term = lambda c: c * F.log2(F.greatest(c, F.lit(1)))

    def moved(counts: Column, total: Column, code: Column, by: int) -> tuple[Column, Column]:
        count = F.element_at(counts, code)
        return (F.concat(F.slice(counts, F.lit(1), code - 1), F.array(count + by), F.slice(counts, code + 1, F.lit(128))),
                total + term(count + by) - term(count))

    def enter(state: Column, step: Column) -> Column:
        counts, total = moved(state["counts"], state["total"], step["new"], 1)
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(
            step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    def leave(state: Column, step: Column) -> Column:
        counts, total = moved(state["counts"], state["total"], step["old"], -1)
        return F.struct(counts.alias("counts"), total.alias("total"), state["least"].alias("least"))

    # The string is cut into characters once. Each step takes one, after the one that leaves the window for it.
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.ascii(c) + 1)
    pairs = F.zip_with(codes, F.concat(F.array_repeat(F.lit(0), window), codes), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    numbered = F.transform(F.filter(pairs, lambda p: p["new"].isNotNull()), lambda p, i: F.struct(
        p["new"].alias("new"), p["old"].alias("old"), (i >= window - 1).alias("full")))
    steps = F.flatten(F.transform(numbered, lambda p: F.when(p["old"] > 0, F.array(
        F.struct(F.lit(None).cast("int").alias("new"), p["old"].alias("old"), p["full"].alias("full")), p)).otherwise(F.array(p))))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(1e9).alias("least"))
    return F.aggregate(steps, start, lambda s, p: F.when(p["new"].isNotNull(), enter(s, p)).otherwise(leave(s, p)),
                       lambda s: F.greatest(F.log2(F.lit(float(window))) - s["least"] / window, F.lit(0.0)))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", window: int = WINDOW) -> DataFrame:
    """``docs`` with an array ``into`` of secrets: ``start``, ``rank``, ``end`` and ``kind``, by start and rank.

    Places count code points, the end exclusive. Strings found by entropy are listed
    only where no pattern found a secret. A null or empty text has none.
    """
    base, extra = free_name(docs, "by_pattern"), free_name(docs, "by_entropy")
    whole = F.coalesce(column(text), F.lit(""))
    found = [_spans(whole, pattern, kind, rank, group, lambda v, least=least: F.length(v) >= least)
             for rank, (kind, pattern, group, least) in enumerate(PATTERNS)]
    random = [_spans(whole, pattern, kind, rank, 0, lambda v, limit=limit:
                     ((F.length(v) > ALLOWED_LENGTH) | ~v.rlike(ALLOWED)) & (window_entropy(v, window) >= limit))
              for rank, (kind, pattern, limit) in enumerate(CANDIDATES, len(PATTERNS))]
    apart = F.filter(column(extra), lambda x: ~F.exists(
        column(base), lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    kept = [column(c) for c in docs.columns if c.lower() != into.lower()]
    return (docs.withColumn(base, F.concat(*found)).withColumn(extra, F.concat(*random))
            .select(*kept, F.array_sort(F.concat(column(base), apart)).alias(into)))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: secrets of each pattern, a digest of their places, and all places in text form."""
    into = free_name(docs, "secrets")
    found = find_secrets(docs.select(column(key), column(text)), text, into)
    spans = column(into)
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        column(key), *(count(p[0]) for p in PATTERNS),
        F.sha2(joined(F.filter(spans, lambda s: s["rank"] < len(PATTERNS))), 256).alias("base_sha256"),
        joined(spans).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts and columns stay as they are."""
    into = free_name(docs, "secrets")
    whole = column(text)

    def cut(state: Column, span: Column) -> Column:
        # A span inside the one before adds nothing; one that reaches beyond it is masked together with it.
        plain = F.when(span["start"] >= state["at"], F.array(
            F.substring(whole, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise(
            F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], plain).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(column(into), start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(whole, s["at"] + 1, F.length(whole))))
    return find_secrets(docs, text, into).select(*(
        F.when(F.size(column(into)) > 0, masked).otherwise(whole).alias(c) if c == text else column(c)
        for c in docs.columns))
