"""Find and mask personal data with regular expressions, checksums and context words.

Every kind of personal data has an expression that proposes spans, a check that confirms them
(Luhn for cards, mod-97 for account numbers, ranges of digits for others) and a score. Words
near a span that speak of its kind raise the score; a span counts when its score reaches the
threshold. E-mail and IP addresses, cards and international phone numbers count by their form
alone; the other kinds are too common as plain numbers or letters and need their context or
checksum. Only built-in column functions are used, and no text is cut short.

The expressions look back instead of retrying inside a run, so their time grows with the text
and not with its square, also on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.native import let, running_sums

#: A span counts from this score on, a context word adds so much, and so many characters count as near.
THRESHOLD, CONTEXT_BONUS, CONTEXT_BEFORE, CONTEXT_AFTER = 0.6, 0.4, 40, 20

#: Characters of a bank account number (IBAN) without spaces, and the countries whose numbers have so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers, each as long as its country's are, so that words and numbers behind it stay outside.

    Countries without a known length get the longest run.
    """
    known = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+"
                     for length, countries in IBAN_LENGTHS.items())
    others = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{others})(?![A-Za-z0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts(value: Column) -> Column:
    plain = F.transform(F.split(value, "\\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(plain, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def _mod_97(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _any(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes a span, what confirms it, and what it scores."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str = ""


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _any, 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, 1.0),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         lambda v: F.call_function("luhn_check", _digits(v)), 1.0),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), 1.0),
    Kind("iban", _account_pattern(), _mod_97, 0.8, r"iban|account|konto|compte|cuenta"),
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _any, 0.4,
         r"ssn|social security|tax|steuer|fiscal"),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[a-fA-F]{0,127}[0-9])[0-9a-fA-F]{32,128}(?![A-Za-z0-9])", _any, 0.3,
         r"token|secret|passw|api.?key|credential"),
    Kind("local_phone", r"(?<![0-9+] ?)(?<![0-9(+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", _any, 0.4,
         r"phone|call|tel\b|mobile|fax|handy|móvil"),
)
#: The first kinds, which count by their form alone.
FORM_KINDS = ("email", "ip", "card", "phone")


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")



def _kept(kind: Kind, value: Column, before: Column, after: Column) -> Column:
    """Whether a proposed span counts."""
    if kind.score >= THRESHOLD:
        return kind.confirmed(value)
    near = F.lower(F.concat(F.right(before, F.lit(CONTEXT_BEFORE)), F.lit(" "), F.left(after, F.lit(CONTEXT_AFTER))))
    score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
    return kind.confirmed(value) & (score >= THRESHOLD)


def _before(pieces: Column, values: Column, i: Column) -> Column:
    """The text in front of match ``i``, back to the match before the last."""
    return F.concat(F.coalesce(F.get(pieces, i - 1), F.lit("")), F.coalesce(F.get(values, i - 1), F.lit("")), F.get(pieces, i))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind in a text that isn't null, as structs of start, rank, name and end (exclusive)."""

    def placed(values: Column) -> Column:
        def with_pieces(pieces: Column) -> Column:
            lengths = F.flatten(F.zip_with(pieces, values, lambda p, v: F.array(
                F.length(p).cast("long"), F.coalesce(F.length(v), F.lit(0)).cast("long"))))
            return let(running_sums(lengths), lambda at: F.filter(
                F.transform(values, lambda v, i: F.when(
                    F.coalesce(_kept(kind, v, _before(pieces, values, i), pieces[i + 1]), F.lit(False)),
                    F.struct(at[2 * i + 1].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                             at[2 * i + 2].alias("end")))),
                lambda s: s.isNotNull()))

        return F.when(F.size(values) > 0, let(F.split(text, kind.pattern, -1), with_pieces))

    return F.coalesce(let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed), _no_spans())


def _may_hold(text: Column, kind: Kind) -> Column:
    """A cheap look for a character that every span of a kind has."""
    return F.contains(text, F.lit("@")) if kind.name == "email" else text.rlike("[0-9]")


def with_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text, sorted by start.

    ``out`` is an array of structs ``start``, ``rank``, ``kind`` and ``end``: places in code
    points, the end exclusive, and the kind's place in ``KINDS``. Spans of kinds that need
    context are left out where they overlap one that counts by its form. A null or empty text
    has none. Rows are judged one by one, so repeated rows get the same spans; a column that is
    already named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = {k.name: _spans(whole, k, i) for i, k in enumerate(KINDS)}
    numeric = F.when(whole.rlike("[0-9]"), F.concat(*(spans[k.name] for k in KINDS if k.name != "email")))
    every = F.concat(F.when(F.contains(whole, F.lit("@")), spans["email"]).otherwise(_no_spans()),
                     F.coalesce(numeric, _no_spans()))
    found = let(every, lambda spans: F.filter(spans, lambda o: (o["rank"] < len(FORM_KINDS)) | ~F.exists(
        spans, lambda s: (s["rank"] < len(FORM_KINDS)) & (s["start"] < o["end"]) & (o["start"] < s["end"]))))
    return docs.withColumn(out, F.sort_array(found))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in each whole text by its kind in angle brackets, such as ``<EMAIL>``.

    Kinds are masked in turn, so a span inside one that is already masked is gone. All columns
    and rows stay; null and empty texts stay as they are.
    """
    for kind in KINDS:
        docs = docs.withColumn(text, F.when(_may_hold(F.col(text), kind), _masked(F.col(text), kind))
                               .otherwise(F.col(text)))
    return docs


def _masked(text: Column, kind: Kind) -> Column:
    def with_values(values: Column) -> Column:
        return let(F.split(text, kind.pattern, -1), lambda pieces: F.array_join(F.transform(
            pieces, lambda p, i: F.concat(p, F.when(i >= F.size(values), "").when(
                F.coalesce(_kept(kind, F.get(values, i), _before(pieces, values, i), F.get(pieces, i + 1)), F.lit(False)),
                f"<{kind.name.upper()}>").otherwise(F.get(values, i)))), ""))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), with_values)


def count_kind(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
