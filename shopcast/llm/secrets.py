"""Secrets in texts: known shapes, and strings whose characters look random.

Known shapes are assignments to credential names, cloud access keys and long
hexadecimal strings.  Beyond them, every token that could be a random string is
read through a sliding window: as one character enters and one leaves, the
window's character counts and with them its Shannon entropy are updated, and a
window whose entropy reaches the limit of the token's character class marks
the token's span.  Tokens on the allow-list are not reported.

Everything is a column expression; spans are code-point offsets, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6   # characters of an assigned value

# Strings that can be judged: with a digit, all letters and long, or letters whose case changes back and forth.
# Shorter words in plain case have the entropy of random letters, so it says nothing about them.
TOKEN = (r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}"
         r"|(?:[A-Za-z]{20,}+|(?=[A-Z]*+[a-z]++[A-Z]++[a-z]++[A-Z])[A-Za-z]{12,}+)(?![0-9+/_-]))")
WINDOW = 20
SHORT_WINDOW = 12   # for tokens shorter than a window
# Bits per character from which a window looks random, by the token's characters.  Nine in ten windows of random
# digits, hexadecimal digits or mixed characters reach them; letters need more than ordinary words have.
ENTROPY_LIMITS = {r"^[0-9]+$": 2.7, r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z]+$": 3.65, r"^([a-z0-9]+|[A-Z0-9]+)$": 3.55, r"^.*$": 3.7}
SHORT_LIMITS = {r"^[0-9]+$": 2.3, r"^[0-9a-fA-F]+$": 2.6, r"^[A-Za-z]+$": 3.0, r"^([a-z0-9]+|[A-Z0-9]+)$": 2.9, r"^.*$": 3.0}
# Long tokens that are no secrets: placeholders, UUIDs and runs of the alphabet or of digits.
ALLOWED = (r"(?i)example|sample|placeholder|dummy|changeme",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)abcdefghij|0123456789")

KINDS = ("assign", "access", "hex", "entropy")


PIECE = 256   # states that are collected together


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` and functions inside it refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _states(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """All states that ``step`` passes through from ``start``, one after each item.

    They are collected in pieces, as every addition copies the array it adds to.
    """
    none = F.slice(F.array(start), 1, 0)
    both = lambda last, all_: F.struct(last.alias("last"), all_.alias("all"))
    within = lambda piece, last: F.aggregate(piece, both(last, none), lambda state, item: _bound(
        step(state["last"], item), lambda new: both(new, F.concat(state["all"], F.array(new)))))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PIECE).cast("int")),
                         lambda i: F.slice(items, i * PIECE + 1, F.lit(PIECE)))
    collected = F.aggregate(pieces, both(start, none), lambda state, piece: _bound(
        within(piece, state["last"]), lambda new: both(new["last"], F.concat(state["all"], new["all"]))), lambda state: state["all"])
    return F.when(F.size(items) > 0, collected).otherwise(none)


def _located(text: Column, pattern: str, found: Column) -> Column:
    """Matches of ``pattern`` (``found``, in order) as structs of ``start``, ``end``, ``value``."""
    def place(last: Column, match: Column) -> Column:
        begin = last["end"] + match["before"]
        return F.struct(begin.alias("start"), (begin + F.length(match["value"])).alias("end"), match["value"].alias("value"))

    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    matches = F.zip_with(found, between, lambda value, before: F.struct(F.length(before).alias("before"), value.alias("value")))
    return _bound(matches, lambda m: _states(m, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value")), place))


def random_range(token: Column, window: int = WINDOW, limits: dict[str, float] | None = None) -> Column:
    """``first`` and ``last`` offset covered by windows of ``token`` that look random; nulls if none does."""
    limit = F.lit(None).cast("double")
    for shape, bits in reversed((limits or ENTROPY_LIMITS).items()):
        limit = F.when(token.rlike(shape), bits).otherwise(limit)
    # n * log2(n) for every count a window can have.
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def slide(known: Column, state: Column, i: Column) -> Column:
        chars, alphabet = known["chars"], known["alphabet"]
        enters = F.array_position(alphabet, F.element_at(chars, i)).cast("int")
        leaves = F.when(i > window, F.array_position(alphabet, F.element_at(chars, F.greatest(i - window, F.lit(1))))).cast("int")

        def count(at: Column) -> Column:
            enters, leaves, counts = at["enters"], at["leaves"], state["counts"]
            changed = F.transform(counts, lambda n, k: n + (enters == k + 1).cast("int") - F.coalesce((leaves == k + 1).cast("int"), F.lit(0)))
            more, less = F.element_at(counts, enters), F.element_at(counts, F.coalesce(leaves, F.lit(1)))
            weight = state["weight"] + F.when(leaves.eqNullSafe(enters), 0.0).otherwise(
                weights[more + 1] - weights[more]
                + F.when(leaves.isNotNull(), weights[F.greatest(less - 1, F.lit(0))] - weights[less]).otherwise(0.0))
            counts = F.when(leaves.eqNullSafe(enters), counts).otherwise(changed)
            return F.struct(counts.alias("counts"), weight.alias("weight"))

        def judge(new: Column) -> Column:
            hot = (i >= window) & (F.lit(math.log2(window)) - new["weight"] / window >= known["limit"])
            return F.struct(new["counts"].alias("counts"), new["weight"].alias("weight"),
                            F.coalesce(state["first"], F.when(hot, i - window)).alias("first"),
                            F.when(hot, i).otherwise(state["last"]).alias("last"))
        return _bound(_bound(F.struct(enters.alias("enters"), leaves.alias("leaves")), count), judge)

    def judged(known: Column) -> Column:
        nothing = F.struct(F.transform(known["alphabet"], lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("weight"),
                           F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(known["chars"])), nothing, lambda state, i: slide(known, state, i),
                           lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))

    return _bound(F.split(token, ""), lambda chars: _bound(
        F.struct(chars.alias("chars"), F.array_distinct(chars).alias("alphabet"), limit.alias("limit")), judged))


def _outside(base: Column, random: Column) -> Column:
    """``base`` and those of the ``random`` spans that lie in none of them, in order."""
    def sweep(last: Column, span: Column) -> Column:
        known = span["rank"] < KINDS.index("entropy")
        return F.struct(F.when(known, F.greatest(last["reach"], span["end"])).otherwise(last["reach"]).alias("reach"),
                        (known | (span["end"] > last["reach"])).alias("stays"), span.alias("span"))

    nothing = F.struct(F.lit(-1).alias("reach"), F.lit(False).alias("stays"),
                       F.lit(None).cast("struct<start:int,rank:int,end:int,kind:string>").alias("span"))
    swept = _bound(F.array_sort(F.concat(base, random)), lambda spans: _states(spans, nothing, sweep))
    return F.transform(F.filter(swept, lambda s: s["stays"]), lambda s: s["span"])


def _spans(located: Column, kind: str) -> Column:
    return F.transform(located, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                   m["end"].alias("end"), F.lit(kind).alias("kind")))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """``doc_id`` with ``base`` (spans of known shapes) and ``spans`` (those and random-looking tokens).

    Both are arrays of structs ``start``, ``rank``, ``end``, ``kind`` ordered by
    start, then kind.  A random-looking token inside a span of a known shape is
    not reported again.  A null text counts as empty; the work grows in step with
    the text, also for one long token or many matches.
    """
    text = F.col("body")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).select(
        "doc_id", "body", *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(name) for name, pattern in
                            (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("token", TOKEN))])
    assigned = F.arrays_zip(_located(text, ASSIGN, F.col("assign")).alias("at"),
                            F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)).alias("value"))
    assigned = F.transform(F.filter(assigned, lambda m: F.length(m["value"]) >= LEAST_VALUE), lambda m: m["at"])
    placed = found.select(
        "doc_id",
        F.when(F.size("assign") > 0, assigned).otherwise(F.array()).alias("assign"),
        _located(text, ACCESS, F.col("access")).alias("access"),
        _located(text, HEX, F.col("hex")).alias("hex"),
        _located(text, TOKEN, F.col("token")).alias("token"))
    base = F.array_sort(F.concat(*[_spans(F.col(kind), kind) for kind in KINDS[:3]]))
    tokens = F.filter("token", lambda m: ~m["value"].rlike("|".join(f"(?:{a})" for a in allowed))) if allowed else F.col("token")
    short = min(SHORT_WINDOW, window)
    hot = lambda token: F.when(F.length(token) >= window, random_range(token, window)).otherwise(
        random_range(token, short, SHORT_LIMITS))
    random = F.transform(tokens, lambda m: F.struct(m["start"].alias("start"), hot(m["value"]).alias("hot")))
    random = F.transform(F.filter(random, lambda r: r["hot"]["first"].isNotNull()), lambda r: F.struct(
        (r["start"] + r["hot"]["first"]).alias("start"), F.lit(3).alias("rank"),
        (r["start"] + r["hot"]["last"]).alias("end"), F.lit("entropy").alias("kind")))
    both = placed.select("doc_id", base.alias("base"), random.alias("random"))
    return both.select("doc_id", "base", _outside(F.col("base"), F.col("random")).alias("spans"))
