"""Personal data in texts, with native column expressions only.

Patterns propose spans, checks confirm them: the range of an address's
parts, the Luhn sum of a card number, the count of a phone number's digits,
the remainder by 97 of an account number.  Kinds that a pattern and a check
alone can't settle have a score, which words next to the span raise or
lower.

The patterns are possessive and start only where a run of their characters
starts, so the time for a text is in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a span, or of a list of spans, in which context words count.
NEAR = 40
#: A span is personal data from this score on.
ENOUGH = 0.5


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``check`` confirms a match, ``score`` is that of a
    confirmed one.  ``hint``: a cheap text that every match holds.  A match of
    ``for_words`` nearby adds 0.5 to the score, also from beyond other matches.  One
    of ``against`` takes 0.5 if no other match lies between."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float = 1.0
    hint: str = ""
    for_words: str = ""
    against: str = ""


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0: from the right, each
    second digit counts double, as the sum of its own digits."""
    value = lambda c: F.ascii(c) - 48
    doubled = lambda c: F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), value(c) + 1)
    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double"))
    step = lambda a, c: F.struct((a["sum"] + F.when(a["double"], doubled(c)).otherwise(value(c))).alias("sum"), (~a["double"]).alias("double"))
    return F.aggregate(F.split(F.reverse(number), ""), start, step, lambda a: a["sum"] % 10 == 0)


def luhn_of_digits(text: Column) -> Column:
    return luhn(digits(text))


def account(text: Column) -> Column:
    """Whether an international account number leaves 1 by 97: its first four
    characters go to the end, and letters count from A = 10."""
    plain = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    code = lambda c: F.ascii(c)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(code(c) >= 65, a * 100 + code(c) - 55).otherwise(a * 10 + code(c) - 48) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda m: F.length(digits(m)).between(low, high)


#: Countries by the length of their international account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """An account number ends where its country's length says, whatever follows.
    One of another country goes on as far as it can, but not into a known one."""
    known = [rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}" for length, names in ACCOUNT_LENGTHS.items()]
    codes = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{codes})[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20(?:{codes})[0-9]{{2}})\x20?+[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


#: The base kinds, in the order in which spans that start together are listed.
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255)), hint="."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", lambda m: F.when(F.length(digits(m)).between(12, 19), luhn(digits(m))).otherwise(False)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _between(9, 15), hint="+"),
)

_CARD = r"(?:(?:[0-9]{4}[\x20-]){3}[0-9]{4}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}|[0-9]{13,19})"
#: A card number next to another short number, such as a list number, a check number or a
#: month.  The pattern of cards takes both as one number, whose sum is then wrong.
_CARD_AND_NUMBER = rf"(?=[0-9])(?:(?<=(?:^|[^0-9])[0-9]{{1,3}}[\x20-]){_CARD}(?![\x20-]?[0-9])|(?<![0-9])(?<![0-9][\x20-]){_CARD}(?=[\x20-][0-9]{{1,3}}(?![0-9])))"

#: Kinds that add to the base.
MORE = (
    Kind("key", r"(?<![A-Za-z0-9])(?:sk-[A-Za-z0-9]{10,}+|AKIA[0-9A-Z]{16}(?![0-9A-Z]))", lambda m: F.lit(True)),
    Kind("secret", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+", lambda m: F.lit(True), 0.4, "", r"(?i)\b(token|secret|password|credentials|(api|access|private)[ _-]?key)\b", r"(?i)\b(commit|checksum|revision|digest)\b"),
    Kind("card_and_number", _CARD_AND_NUMBER, luhn_of_digits),
    Kind("iban", _account_pattern(), account),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "-", r"(?i)\b(ssn|social security|tax id)\b", r"(?i)\b(part|model|order|item)\b"),
)
KINDS = BASE + MORE

_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string>"
_BLOCK = 500


def _matches(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches of a kind and the texts between them."""
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _context(gaps: Column, join: Callable[[Column, Column], Column]) -> Column:
    """The text near each match, from the gaps on one side of the matches.  ``join``
    adds a gap to the text so far and cuts it.  Matches leave a space, and a short
    gap without letters continues a list, whose members share what is near it."""
    none = F.array().cast("array<string>")
    start = F.struct(F.lit("").alias("near"), F.array().cast("array<array<string>>").alias("full"), none.alias("now"))

    def step(a: Column, gap: Column) -> Column:
        listed = ~gap.rlike(r"\p{L}") & (F.length(gap) <= NEAR)
        near = F.when(listed, a["near"]).otherwise(join(a["near"], gap))
        whole = F.size(a["now"]) >= _BLOCK
        return F.struct(
            near.alias("near"),
            F.when(whole, F.concat(a["full"], F.array(a["now"]))).otherwise(a["full"]).alias("full"),
            F.concat(F.when(whole, none).otherwise(a["now"]), F.array(near)).alias("now"),
        )

    return F.aggregate(gaps, start, step, lambda a: F.flatten(F.concat(a["full"], F.array(a["now"]))))


def _confirmed(kind: Kind, m: Column) -> Column:
    ok = kind.check(m["match"])
    if not kind.for_words:
        return ok
    between = F.concat(F.right(m["before"], F.lit(NEAR)), F.lit(" \n "), F.left(m["after"], F.lit(NEAR)))
    near = F.concat(m["near_before"], F.lit(" \n "), m["near_after"])
    score = kind.score + F.when(near.rlike(kind.for_words), 0.5).otherwise(0.0) - F.when(between.rlike(kind.against), 0.5).otherwise(0.0)
    return ok & (score >= ENOUGH)


def _found(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Each match with the texts before and after it, up to the next match, and
    what is near it if the kind has context words."""
    before, after = F.slice(gaps, F.lit(1), F.size(matches)), F.slice(gaps, F.lit(2), F.size(matches))
    columns = [matches.alias("match"), before.alias("before"), after.alias("after")]
    if kind.for_words:
        ahead = _context(F.reverse(after), lambda near, gap: F.left(F.concat(gap, F.lit(" "), near), F.lit(NEAR)))
        columns += [_context(before, lambda near, gap: F.right(F.concat(near, F.lit(" "), gap), F.lit(NEAR))).alias("near_before"), F.reverse(ahead).alias("near_after")]
    return F.arrays_zip(*columns)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of a kind: a fold over the matches keeps the position.
    Spans are gathered in blocks, so that a long list is not copied at each step."""
    none = F.array().cast(f"array<{_SPAN}>")
    matches, gaps = _matches(text, kind)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("full"), none.alias("now"))

    def step(a: Column, m: Column) -> Column:
        begin = a["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"))
        whole = F.size(a["now"]) >= _BLOCK
        kept = F.when(whole, none).otherwise(a["now"])
        return F.struct(
            end.alias("at"),
            F.when(whole, F.concat(a["full"], F.array(a["now"]))).otherwise(a["full"]).alias("full"),
            F.when(_confirmed(kind, m), F.concat(kept, F.array(span))).otherwise(kept).alias("now"),
        )

    found = F.aggregate(_found(kind, matches, gaps), start, step, lambda a: F.flatten(F.concat(a["full"], F.array(a["now"]))))
    return F.when(_may_hold(text, kind), found).otherwise(none)


def _may_hold(text: Column, kind: Kind) -> Column:
    hint = F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)
    return F.coalesce(hint & text.rlike(kind.pattern), F.lit(False))


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: the personal data of each text, ordered by start and then kind.

    A span holds ``start``, ``rank`` (of its kind), ``end`` (code points, end
    exclusive) and ``kind``; spans of different kinds may overlap.  Null and empty texts have
    none.  Rows are neither merged nor lost, and a column ``spans`` is replaced.
    """
    each = [_spans(F.col("text"), kind, i) for i, kind in enumerate(kinds)]
    return docs.withColumn("spans", F.array_sort(F.concat(*[F.coalesce(s, F.array().cast(f"array<{_SPAN}>")) for s in each])))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, kind: Kind) -> Column:
    matches, gaps = _matches(text, kind)

    def said(m: Column) -> Column:
        found = _confirmed(kind, m)
        return F.concat(m["before"], F.when(found, f"<{kind.name}>").otherwise(m["match"]))

    parts = F.transform(_found(kind, matches, gaps), said)
    return F.when(_may_hold(text, kind), F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))).otherwise(text)


def mask(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace each confirmed span of ``text`` by its kind in angle brackets.

    Kinds are masked one after another: first keys and secrets, which can hold
    other kinds, then phone numbers, whose digits card numbers can claim too.  ``n_chars`` follows the new text; all
    other columns and all rows stay.
    """
    out = docs
    for kind in sorted(kinds, key=lambda k: (k.name not in ("key", "secret"), k.name != "phone")):
        out = out.withColumn("text", _masked(F.col("text"), kind))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
