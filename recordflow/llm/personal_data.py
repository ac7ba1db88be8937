"""Personal data in whole texts: patterns propose spans, validators confirm
them, and words near a span adjust its score.

All work is done by Spark's own expressions. ``split`` and
``regexp_extract_all`` with one pattern give the texts between and of the
matches, so the positions follow from their lengths, and the neighbouring
texts serve as context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from recordflow.llm.frames import id_and_text

_LOCAL = "[A-Za-z0-9._%+-]"

#: Characters of an account number, by the country it begins with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_LENGTHS.items())

#: Possessive quantifiers match the same as greedy ones here, since nothing that
#: they could give back would let the rest match; they keep long runs linear.
#: An address can only start where its run of local characters or digits starts.
#: An account number is matched by its first four characters and read ahead as
#: group 1, so that one which begins inside a wrong candidate is tried as well.
PATTERNS = {
    "email": f"(?:\\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[ -]?+[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
    "iban": f"\\b(?=({_IBAN})\\b)[A-Z]{{2}}[0-9]{{2}}",
}
#: A text without a match of its kind's hint has no match of the pattern either.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]", "iban": "[A-Z]{2}[0-9]{2}"}

#: Words beside a span that make its kind likelier.
CONTEXT = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "\\bip\\b|address|host|server|adresse",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|anruf",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when used inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _small_parts(text: Column) -> Column:
    """Every dotted part is at most 255, leading zeros aside."""
    def small(part):
        bare = F.regexp_replace(part, "^0+", "")
        return (F.length(bare) < 3) | ((F.length(bare) == 3) & (bare <= "255"))
    return F.forall(F.split(text, "\\."), small)


def _mod97(text: Column) -> Column:
    """The account number with its first four characters last and letters as 10 to 35 leaves 1 modulo 97."""
    bare = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return _small_parts(text)
    if kind == "card":
        return _let(_digits(text), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    if kind == "iban":
        return _mod97(text)
    return F.lit(True)


def _findings(kind: str, text: Column, near: int) -> Column:
    """Confirmed spans of one kind: order, kind, start, end, score."""
    order = list(PATTERNS).index(kind)
    pattern = F.lit(PATTERNS[kind])

    def spans(parts):
        found, between, whole = parts["found"], parts["between"], parts["whole"]
        ends = F.aggregate(
            F.transform(found, lambda m, i: F.length(F.get(between, i)) + F.length(m)), F.array(F.lit(0)),
            lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)))

        def span(m, i, matched):
            text = F.get(whole, i)
            ahead = F.length(text) - F.length(m)
            end = matched + ahead
            beside = F.concat_ws(" ", F.right(F.get(between, i), F.lit(near)),
                                 F.substr(F.get(between, i + 1), ahead + 1, F.lit(near)))
            likelier = F.when(F.lower(beside).rlike(CONTEXT[kind]), 0.1).otherwise(0.0)
            return F.struct((matched - F.length(m)).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                            end.alias("end"), (F.lit(BASE_SCORE[kind]) + likelier).alias("score"),
                            _valid(kind, text).alias("valid"))

        return _let(ends, lambda e: F.transform(found, lambda m, i: span(m, i, F.get(e, i + 1))))

    some = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                    F.regexp_extract_all(text, pattern, F.lit(1 if kind == "iban" else 0)).alias("whole"),
                    F.split(text, PATTERNS[kind], -1).alias("between"))
    checked = F.filter(_let(some, spans), lambda s: s["valid"])
    return F.when(text.rlike(HINTS[kind]), checked)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", near: int = 40) -> DataFrame:
    """Every confirmed span of personal data: ``doc_id`` and ``findings``, an
    array of (start, order, kind, end, score) by start, then kind.

    Positions count code points, end exclusive. Kinds: ``email``, ``ip`` (parts
    up to 255), ``card`` (12 to 19 digits that pass Luhn's check), ``phone`` (9
    to 15 digits) and ``iban`` (its country's length and remainder 1 modulo 97).
    A span that fails its check is dropped; only for ``iban`` are others inside
    it tried. Spans of different kinds may overlap. ``score`` rises by 0.1 when a context word lies within ``near``
    characters. NULL and empty texts have no findings; repeated rows and NULL
    ids give a row each.
    """
    texts = id_and_text(docs, id_col, text_col)
    found = [F.coalesce(_findings(kind, F.col("text"), near), F.array()) for kind in PATTERNS]
    return texts.select(F.col("doc").alias("doc_id"), F.array_sort(F.concat(*found)).alias("findings"))
