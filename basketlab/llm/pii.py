"""Finds and masks personal data with regular expressions, checksums and context words.

Patterns propose spans, validators confirm them, and words shortly before a span raise its
score. Everything is a column expression, so it runs inside the JVM. The patterns use
possessive quantifiers and look-behinds where a plain form would read a long run of
characters again and again; they match the same spans.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check of a string of at most 20 digits: every second one from the right doubled."""
    filled = F.lpad(digits, 20, "0")
    doubled = F.translate(filled, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else filled, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check of an IBAN without spaces: rearranged, with letters as 10 to 35, it leaves 1."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    rest = F.aggregate(
        F.split(turned, "(?<=.)(?=.)"),
        F.lit(0),
        lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    )
    return rest == 1


def _has_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits_of(value)).between(low, high)


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: An IBAN ends where its country's length says, whatever words or numbers follow it.
IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """A kind of personal data; ``score`` is that of a confirmed span without context."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = [
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True), 0.9, "mail|contact|write to",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, r"\bip\b|address|host|server",
    ),
    Kind(
        # Whole runs only, and none that is too short, so that plain numbers make no matches.
        "card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
        lambda value: _has_digits(14, 19)(value) & passes_luhn(digits_of(value)), 0.8, "card|visa|credit|payment",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(10, 15), 0.7, "phone|call|mobile|tel|fax"),
    Kind(
        "iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        lambda value: passes_mod_97(F.regexp_replace(value, " ", "")), 0.9, "iban|account|bank",
    ),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security|national id|tax id",
    ),
    Kind(
        "secret", r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?:password|passwd|api_key|secret|token)[=:][^\s]++)",
        lambda value: F.lit(True), 0.8, "key|login|credential",
    ),
]
#: Kinds whose confirmed spans count whatever their score.
ALWAYS_KEPT = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
#: Spans handled at a time.
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _block_numbers(items: Column) -> Column:
    return F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))


def _block(items: Column, number: Column) -> Column:
    return F.slice(items, number * BLOCK + 1, F.lit(BLOCK))


def _running(items: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """``[step(null, x1), step(that, x2), ...]``: each item with what the one before it led to.

    An array can only grow by being copied, so the result grows in blocks, which keeps the time
    for very many items from growing with their square. ``kind`` is the type of the results.
    """

    def last(done: Column) -> Column:
        return F.try_element_at(done, F.lit(-1))

    def blocks(items: Column) -> Column:
        return F.aggregate(
            _block_numbers(items),
            F.array().cast(f"array<array<{kind}>>"),
            lambda done, i: F.concat(done, F.array(_let(last(last(done)), lambda before: F.aggregate(
                _block(items, i),
                F.array().cast(f"array<{kind}>"),
                lambda own, item: F.concat(own, F.array(step(F.coalesce(last(own), before), item))),
            )))),
        )

    return F.flatten(_let(items, blocks))


def _spans_of(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind; leftmost matches that don't overlap, none tried again."""
    # What stands between the matches gives their places, in characters.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"))

    def place(before: Column, part: Column) -> Column:
        start = F.coalesce(before["end"], F.lit(0)) + F.length(part["gap"])
        return F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["gap"].alias("gap"), part["value"].alias("value"))

    placed = _running(F.filter(parts, lambda part: part["value"].isNotNull()), place, "struct<start:int,end:int,gap:string,value:string>")
    valid = F.filter(placed, lambda span: kind.valid(span["value"]))
    scored = F.transform(valid, lambda span: F.struct(
        span["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"), span["end"].alias("end"),
        F.least(F.lit(1.0), kind.score + F.when(F.lower(F.right(span["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
    ))
    return F.when(text.rlike(kind.pattern), scored).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind_order:int,kind:string,end:int,score:double>>"


def personal_data(text: str | Column, min_score: float = 0.5) -> Column:
    """Array of spans ``(start, kind_order, kind, end, score)`` by start, then kind.

    Places count characters from 0; the end is exclusive. Spans of different kinds may
    overlap. E-mail addresses, IP addresses, payment cards and phone numbers are listed
    whenever they are valid, other kinds from ``min_score`` on. Null texts have no spans.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    found = [_spans_of(text, i, kind) for i, kind in enumerate(KINDS)]
    return F.array_sort(F.filter(F.concat(*found), lambda span: span["kind"].isin(*ALWAYS_KEPT) | (span["score"] >= min_score)))


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, like ``[EMAIL]``.

    Overlapping spans become one, named for the first. Null texts stay null, and all other
    columns stay as they are.
    """
    text = F.col(text_col)

    def reach(before: Column, span: Column) -> Column:
        start = F.coalesce(before["end"], F.lit(0))
        return F.struct(start.alias("after"), span["start"].alias("start"), F.greatest(start, span["end"]).alias("end"), span["kind"].alias("kind"))

    def masked_block(spans: Column) -> Column:
        # Finding a place takes longer the further in it is, so the block's part is cut out first.
        at = F.element_at(spans, 1)["after"]
        return _let(F.substring(text, at + 1, F.element_at(spans, -1)["end"] - at), lambda part: F.array_join(F.transform(
            spans, lambda span: F.when(span["start"] >= span["after"], F.concat(
                F.substring(part, span["after"] - at + 1, span["start"] - span["after"]), F.lit("["), F.upper(span["kind"]), F.lit("]")
            )).otherwise("")
        ), ""))

    def masked(spans: Column) -> Column:
        blocks = F.transform(_block_numbers(spans), lambda i: _let(_block(spans, i), masked_block))
        rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
        return F.when(F.size(spans) > 0, F.concat(F.array_join(blocks, ""), rest)).otherwise(text)

    spans = _running(personal_data(text, min_score), reach, "struct<after:int,start:int,end:int,kind:string>")
    return docs.withColumn(text_col, _let(spans, masked))
