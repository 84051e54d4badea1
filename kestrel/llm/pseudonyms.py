"""Format-preserving pseudonyms for personal data.

Numbers and dates are found by pattern, validated, and replaced by another
value of the same format.  The replacement is a keyed permutation of all values
of that format (a Feistel network over two parts of the number), so equal
values get equal pseudonyms in every document, different values never meet, and
the key's owner can reverse it.  Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import bind, documents

ROUNDS = 8
# It starts where its characters start, or long unbroken text would be searched from every letter.
EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"
ASSIGNED = r"[\"']? {0,3}[=:] {0,3}[\"']?"
KEY_NAME = rf"(?i:token|key|secret){ASSIGNED}"
PASSWORD_NAME = rf"(?i:password|passwd|passphrase|pwd){ASSIGNED}"
SECRET = rf"{KEY_NAME}[A-Za-z0-9_\-]{{16,}}|{PASSWORD_NAME}[^\s\"']{{3,}}[^\s\"'.,;:)\]]"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
YEAR_FIRST = r"(?<!\d)\d{4}(?:-\d{2}-|/\d{2}/|\.\d{2}\.)\d{2}(?!\d)"
YEAR_LAST = r"(?<![\d.])\d{1,2}(?:-\d{1,2}-|/\d{1,2}/|\. ?\d{1,2}\. ?)\d{4}(?!\d)"
# With a country code, in groups of 3, 3 and 4 digits, or with a leading zero.
PHONE = (r"\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\+\d(?:(?:[ .\-/]|\) ?| ?\()?\d){7,14}(?!\d)"
         r"|(?<![\d.\-])(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)"
         r"|(?<![\d.\-])0\d{1,4}[ \-/]\d{3,4}[ \-]?\d{3,4}(?!\d)")
CARD = (r"(?<![\d.])(?:\d{14,19}|4\d{12}|\d{4}[ .\-]\d{4}[ .\-]\d{4}[ .\-]\d{4}(?:[ .\-]\d{3})?"
        r"|\d{4}[ .\-]\d{6}[ .\-]\d{4,5})(?!\d)")
PERSONAL = "|".join((SECRET, EMAIL, IP, YEAR_FIRST, YEAR_LAST, CARD, PHONE))
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# The Gregorian calendar repeats after 400 years of 146,097 = 189 * 773 days.
FIRST_DAY, CALENDAR = "1800-01-01", (189, 773)


def keyed_number(key: str, label: Column, value: Column) -> Column:
    """A number below 2**60 that only the key's owner can compute."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), label, value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(number: Column, sizes: tuple[int | Column, int | Column], key: str, label: str) -> Column:
    """A keyed permutation of 0 to ``sizes[0] * sizes[1]`` - 1.

    The number is split in two digits of those sizes.  In turn, each is shifted
    by a keyed function of the other, which a shift back undoes.
    """
    high_size, low_size = sizes

    def turn(pair, step):
        high = F.pmod(pair["high"] + keyed_number(key, F.concat(F.lit(label), step.cast("string")), pair["low"]),
                      F.lit(high_size))
        return bind(high, lambda h: F.struct(
            h.alias("high"),
            F.pmod(pair["low"] + keyed_number(key, F.concat(F.lit(label + "/"), step.cast("string")), h),
                   F.lit(low_size)).alias("low")))

    start = F.struct(F.call_function("div", number, F.lit(low_size)).alias("high"), F.pmod(number, F.lit(low_size)).alias("low"))
    steps = F.sequence(F.lit(1), F.lit(ROUNDS // 2))
    return F.aggregate(steps, start, turn, lambda pair: pair["high"] * low_size + pair["low"])


def permuted_digits(digits: Column, key: str, label: str) -> Column:
    """A keyed permutation of all strings of as many digits, up to 18."""
    half = F.floor(F.length(digits) / 2)
    sizes = F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), F.length(digits) - half).cast("long")
    return F.lpad(permuted(digits.cast("long"), sizes, key, label).cast("string"), F.length(digits), F.lit("0"))


def only_digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def with_digits(found: Column, digits: Column) -> Column:
    """``found``, which ends in a digit, with its digits replaced in turn and all else in place."""
    parts = F.regexp_extract_all(found, F.lit(r"\D*\d"), F.lit(0))
    return F.array_join(F.transform(parts, lambda part, i: F.concat(
        F.left(part, F.length(part) - 1), F.substring(digits, i + 1, F.lit(1)))), "")


def luhn_digit(payload: Column) -> Column:
    """The check digit (0 to 9) that makes ``payload`` a valid card number."""
    def doubled(position):
        twice = F.substring(payload, F.length(payload) - position, F.lit(1)).cast("int") * F.when(
            position % 2 == 0, F.lit(2)).otherwise(F.lit(1))
        return F.when(twice > 9, twice - 9).otherwise(twice)

    places = F.sequence(F.lit(0), F.length(payload) - 1)
    return F.aggregate(F.transform(places, doubled), F.lit(0), lambda total, n: total + n, lambda total: F.pmod(-total, F.lit(10)))


def card_pseudonym(found: Column, key: str) -> Column:
    def replaced(digits):
        payload = F.left(digits, F.length(digits) - 1)
        valid = luhn_digit(payload).cast("string") == F.right(digits, F.lit(1))
        new = bind(permuted_digits(payload, key, "card"), lambda n: F.concat(n, luhn_digit(n).cast("string")))
        return F.when(valid, bind(new, lambda n: with_digits(found, n))).otherwise(found)

    return bind(only_digits(found), replaced)


def phone_pseudonym(found: Column, key: str) -> Column:
    """The country code stays, so a number gets the same digits with and without it."""
    before_bracket = only_digits(F.regexp_extract(found, r"^[^(]*\(", 0))
    country = F.when(before_bracket != "", before_bracket).when(
        found.startswith("+"), F.regexp_extract(only_digits(found), COUNTRY, 0)).otherwise("")
    return bind(country, lambda c: bind(
        permuted_digits(F.substring(only_digits(found), F.length(c) + 1, F.lit(20)), key, "phone"),
        lambda n: with_digits(found, F.concat(c, n))))


def ip_pseudonym(found: Column, key: str) -> Column:
    def replaced(parts):
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
        return F.when(F.array_max(parts) > 255, found).otherwise(bind(
            permuted(number, (2 ** 16, 2 ** 16), key, "ip"),
            lambda n: F.concat_ws(".", *[F.shiftright(n, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)])))

    return bind(F.transform(F.split(found, r"\."), lambda part: part.cast("long")), replaced)


def date_pseudonym(found: Column, key: str) -> Column:
    """Another date in the same order; the day comes before the month wherever that gives a date."""
    first, n_days = F.lit(FIRST_DAY).cast("date"), CALENDAR[0] * CALENDAR[1]

    def moved(day):
        return permuted(day, CALENDAR, key, "date")

    def moved_past_12th(day):
        # Only days after the 12th show that the month comes first, so the result must be one too.
        return F.aggregate(F.sequence(F.lit(1), F.lit(40)), moved(day), lambda d, _: F.when(
            F.dayofmonth(F.date_add(first, d.cast("int"))) > 12, d).otherwise(moved(d)))

    def written(order, move, pattern):
        def replaced(parts):
            day = F.datediff(F.concat_ws("-", *[parts[k] for k in order]).try_cast("date"), first).cast("long")
            new = bind(move(day), lambda d: F.date_format(F.date_add(first, d.cast("int")), pattern))
            # Without leading zeros, the parts are put between the separators as they are.
            marks = [F.regexp_extract(found, r"^\d+(\D+)\d+(\D+)", k) for k in (1, 2)]
            short = bind(new, lambda n: F.concat(
                F.substring(n, 1, 2).cast("int").cast("string"), marks[0],
                F.substring(n, 3, 2).cast("int").cast("string"), marks[1], F.substring(n, 5, 4)))
            return F.when(day.between(0, n_days - 1), F.when(
                F.length(only_digits(found)) == 8, bind(new, lambda n: with_digits(found, n))).otherwise(short))

        return bind(F.regexp_extract_all(found, F.lit(r"\d+"), F.lit(0)), replaced)

    return F.when(found.rlike(r"^\d{4}"), F.coalesce(written((0, 1, 2), moved, "yyyyMMdd"), found)).otherwise(
        F.coalesce(written((2, 1, 0), moved, "ddMMyyyy"), written((2, 0, 1), moved_past_12th, "MMddyyyy"), found))


def keyed_text(found: Column, key: str) -> Column:
    """Hexadecimal text that stands for ``found``; it cannot be reversed."""
    return F.sha2(F.concat_ws("|", F.lit(key), found), 256)


def email_pseudonym(found: Column, key: str) -> Column:
    return F.concat(F.lit("user"), F.substring(keyed_text(F.lower(found), key), 1, 12), F.lit("@"),
                    F.substring_index(found, "@", -1))


def secret_pseudonym(found: Column, key: str) -> Column:
    name = F.regexp_extract(found, rf"^(?:{KEY_NAME}|{PASSWORD_NAME})", 0)
    value = F.substring(found, F.length(name) + 1, F.length(found))
    return bind(value, lambda v: F.concat(name, F.rpad(
        keyed_text(v, key), F.length(v), keyed_text(F.concat(v, F.lit("+")), key))))


KINDS = ((SECRET, secret_pseudonym), (EMAIL, email_pseudonym), (IP, ip_pseudonym),
         (f"{YEAR_FIRST}|{YEAR_LAST}", date_pseudonym), (CARD, card_pseudonym), (PHONE, phone_pseudonym))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of ``PERSONAL``; a value that fails validation stays as it is."""
    chosen = found
    for pattern, replace in reversed(KINDS):
        chosen = F.when(found.rlike(rf"^(?:{pattern})$"), replace(found, key)).otherwise(chosen)
    return chosen


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Every document with personal data replaced: ``doc_id``, ``n_replaced``, ``text``.

    Covers e-mail addresses, IPv4 addresses, dates in digits with a year from 1800
    to 2199, card numbers of 13 to 19 digits with a valid check digit, and after
    their name keys from 16 and passwords from 4 characters.  Phone numbers need a
    country code, a leading zero or groups of 3, 3 and 4 digits; others look like
    any number and stay.  So do dates with month names or two-digit years.
    A text without personal data, NULL included, stays as it is.
    """
    text = docs["text"]

    def replaced(found):
        new = F.transform(found, lambda value: pseudonym(value, key))
        between = F.split(text, PERSONAL, -1)
        return bind(new, lambda n: F.struct(
            F.size(F.filter(n, lambda value, i: value != F.get(found, i))).cast("long").alias("n_replaced"),
            F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(n, i), F.lit("")))), "")
            .alias("text")))

    unchanged = F.struct(F.lit(0).cast("long").alias("n_replaced"), text.alias("text"))
    # Digits, an at sign or an assignment are in every match; most texts have none of them.
    done = F.when(text.rlike(r"[0-9@=:]"), bind(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), replaced)).otherwise(unchanged)
    return docs.select(docs["doc_id"], F.array(done).alias("done")).select("doc_id", F.inline_outer("done"))


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced under ``key``.

    Without one, the key comes from the setting ``kestrel.pseudonym.key``.  Keep it
    secret: whoever knows it can reverse the result.
    """
    key = key or spark.conf.get("kestrel.pseudonym.key", None)
    if not key:
        raise ValueError("give a secret key, or set kestrel.pseudonym.key")
    return pseudonymise(documents(spark, folder), key)
