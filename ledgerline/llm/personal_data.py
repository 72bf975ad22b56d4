"""Finding personal data: patterns propose spans, checksums confirm them, context settles doubt.

Spans are in code points, end exclusive. For each kind of data one regular
expression cuts the text into matches and the pieces between them; adding up
their lengths gives every match its place, all in built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import free_name
from ledgerline.sources.tables import read_table

# Spans of this score or more are reported.
ACCEPTED = 0.8
# Characters before a match in which context words count.
CONTEXT_CHARS = 40
# Matches in each of the lists in which those of a text are placed.
LIST_LENGTH = 128


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check: every second digit from the right doubled, the digit sum a multiple of ten."""
    right_first = F.split(F.reverse(digits), "")
    # What a digit adds when doubled: 5 doubles to 10, which counts as 1 + 0.
    doubled = F.transform(F.split(F.translate(F.reverse(digits), "0123456789", "0246813579"), ""), lambda d: d)
    plain_sum = F.aggregate(F.filter(right_first, lambda d, i: i % 2 == 0), F.lit(0), lambda s, d: s + F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled_sum = F.aggregate(F.filter(doubled, lambda d, i: i % 2 == 1), F.lit(0), lambda s, d: s + F.coalesce(d.try_cast("int"), F.lit(0)))
    return (plain_sum + doubled_sum) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The check of international account numbers: first four characters last, letters as 10 to 35, remainder 1."""
    code = F.upper(F.regexp_replace(account, " ", ""))
    moved = F.split(F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(c == "", rest).when(value >= 65, (rest * 100 + value - 55) % 97).otherwise((rest * 10 + value - 48) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is what a match is worth that passes ``valid``; one with a
    ``context`` word shortly before it gains 0.3. Kinds that are ``certain``
    are reported whatever their score. Every match holds the text ``needs``.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = True
    needs: str = ""


# How many characters international account numbers have, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# A number ends where its country says, whatever follows. Others take all that could belong to them.
_BY_COUNTRY = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])" for length, codes in ACCOUNT_LENGTHS.items())
ACCOUNT = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_BY_COUNTRY}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9]))"


# The quantifiers that end in a second plus never give back what they took. That
# changes no match here, and keeps the matcher from recursing or rescanning on very
# long runs of digits or letters. (?:\G|(?<![...])) starts a match only where a run
# of its characters starts or the last match ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact|contacto|kontakt", needs="@"),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
        0.7,
        r"\bip\b|address|host|server",
        needs=".",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: F.length(_digits(m)).between(13, 19) & passes_luhn(_digits(m)), 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile|fax", needs="+"),
    Kind("iban", ACCOUNT, passes_mod97, 0.9, "iban|account|konto|compte|cuenta", certain=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike(r"^(?:000|666|9)|-00-|-0000$"), 0.5, r"\bssn\b|social security", certain=False, needs="-"),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.certain)


def _spans(text: Column, matches: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score) for the ``matches`` of one kind, in text order."""
    pieces = F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1))
    parts = F.coalesce(F.arrays_zip(pieces.alias("before"), matches.alias("match")), F.array())
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def place(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        found = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), F.lower(F.right(part["before"], F.lit(CONTEXT_CHARS))).alias("before"))
        spans = F.when(kind.valid(part["match"]), F.concat(acc["all"], F.array(found))).otherwise(acc["all"])
        return F.when(part["match"].isNull(), acc).otherwise(F.struct(end.alias("at"), spans.alias("all")))

    def chars(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda n, part: n + F.length(part["before"]) + F.coalesce(F.length(part["match"]), F.lit(0)))

    # Each step of an aggregate copies what it has gathered, and a text may hold many thousand
    # numbers. So parts go in short lists, each of which starts where those before it end.
    def place_all(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / LIST_LENGTH).cast("int")
        lists = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(parts, i * LIST_LENGTH + 1, F.lit(LIST_LENGTH)))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(lists, begin, lambda acc, some: F.struct((acc["at"] + chars(some)).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts")), lambda acc: acc["starts"])
        placed = F.zip_with(lists, starts, lambda some, at: F.aggregate(some, F.struct(at.alias("at"), none.alias("all")), place, lambda acc: acc["all"]))
        return F.when(F.size(parts) > 0, F.flatten(placed)).otherwise(none)

    # As the variable of a lambda, the parts are computed once.
    placed = F.get(F.transform(F.array(parts), place_all), F.lit(0))
    scored = F.transform(
        placed,
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.lit(1.0), F.lit(kind.score) + F.when(s["before"].rlike(kind.context), 0.3).otherwise(0.0)).alias("score"),
        ),
    )
    return scored if kind.certain else F.filter(scored, lambda s: s["score"] >= ACCEPTED)


def find_personal_data(docs: DataFrame, spans_column: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind and then by start.

    E-mail and IP addresses, payment cards and phone numbers are reported
    wherever pattern and checks agree; account and social security numbers only
    with a score of 0.8 or more. Matches of one kind do not overlap; those of
    different kinds may. NULL and empty texts give an empty array.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == spans_column.lower()])
    names = {k.name: free_name(docs, f"_{k.name}") for k in KINDS}
    digit = free_name(docs, "_has_digit")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")

    # Most texts lack the characters that a kind needs, and are not searched for it.
    def matches(kind: Kind) -> Column:
        possible = F.contains(text, F.lit(kind.needs)) & (F.lit(True) if kind.name == "email" else F.col(digit))
        return F.when(possible, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none)

    searched = docs.withColumn(digit, text.rlike("[0-9]")).withColumns({names[k.name]: matches(k) for k in KINDS})
    found = searched.withColumns({names[k.name]: _spans(text, F.col(names[k.name]), k) for k in KINDS})
    return found.withColumn(spans_column, F.concat(*names.values())).drop(digit, *names.values())


def personal_data_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of personal data as text, counts by kind, and a hash of the certain spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "found").select("doc_id", "found")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(name) for name in BASE_KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        F.col("found").alias("scored_spans"),
    )
