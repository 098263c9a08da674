"""Replacing personal data by pseudonyms of the same format.

Card numbers, phone numbers, account numbers, IP addresses and dates are checked
for validity and then permuted within all valid values of their format by a
keyed Feistel network, so that equal values stay equal across documents and
different ones stay different.  Countries of phone numbers and accounts stay.
E-mail addresses, access tokens and IPv6 addresses get keyed names of the same form.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.sources.tables import read_table

# Rounds of the network; each changes one half of the value.
ROUNDS = 8

# Each kind of value and how it looks.  Order matters: the first that fits wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    # More than 128 characters are a token only with a letter.
    "token": r"(?<![0-9A-Za-z])(?![0-9]{129,}+(?![A-Za-z]))[0-9a-fA-F]{32,}+(?![0-9A-Za-z])",
    "ipv6": r"(?<![0-9A-Za-z:.])(?=[a-fA-F:]*[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
    r"|[0-9a-fA-F]{3,4}(?::[0-9a-fA-F]{1,4}){0,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?![0-9A-Za-z:])",
    # Groups after the bank's end in digits, so that no word after the number is taken for one.
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}| ?[0-9A-Z]{4}(?: ?[0-9A-Z]{2}[0-9]{2}){2,6}(?: ?[0-9]{1,3})?)(?![0-9A-Za-z])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])",
    "phone": r"(?<![0-9])\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    "national": r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9-])(?:[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?:[ -]?[0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{13,19})(?![0-9-])",
}
# Calling codes of countries: those of one and two digits, and else three.
CALLING_CODE = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Dates are permuted within the 400 years from this day on: 189 * 773 days.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)


def _mixed(parts: tuple[Column, Column], sizes: tuple[Column, Column], key: str, tweak: str) -> Column:
    """Permute pairs of whole numbers, each below its size.

    In turn, each is shifted by a keyed hash of the other, which can be undone, so
    no two pairs get the same result.
    """
    first, second = (s.cast("long") for s in sizes)
    start = F.struct(parts[0].alias("a"), parts[1].alias("b"))
    if ROUNDS % 2:
        raise ValueError("ROUNDS must be even")

    def shifted(part: Column, other: Column, size: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), size, turn, other), 256)
        return F.pmod(part + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % size, size)

    def turn(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, shifted(state["a"], state["b"], first, i)).otherwise(state["a"]).alias("a"),
            F.when(odd, state["b"]).otherwise(shifted(state["b"], state["a"], second, i)).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute(value: Column, sizes: tuple[Column, Column], key: str, tweak: str) -> Column:
    """Permute whole numbers below the product of two sizes."""
    second = sizes[1].cast("long")
    mixed = _mixed((F.floor(value / second).cast("long"), F.pmod(value, second)), sizes, key, tweak)
    return mixed["a"] * second + mixed["b"]


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Permute strings of 2 to 32 digits, each length among itself."""
    n = F.length(digits)
    power = lambda k: F.pow(F.lit(10.0), k).cast("long")
    half = F.floor(n / 2).cast("int")
    parts = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    mixed = _mixed(tuple(p.try_cast("long") for p in parts), (power(half), power(n - half)), key, tweak)
    return F.concat(F.lpad(mixed["a"].cast("string"), half, "0"), F.lpad(mixed["b"].cast("string"), n - half, "0"))


def _refill(shape: Column, digits: Column) -> Column:
    """Put digits, in order, in the places of the digits of ``shape``."""
    filled = F.aggregate(
        F.split(shape, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"],
    )
    return filled


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid after these digits."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, F.element_at(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), c.cast("int") + 1)).otherwise(c.cast("int")),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """Valid card numbers stay valid; other numbers of 16 digits are accounts, and
    those of other lengths stay as they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    body, last = F.substr(digits, F.lit(1), n - 1), F.substr(digits, n)
    # Accounts must not become valid cards, so their last digit keeps its
    # distance from the check digit.
    gap = F.pmod(last.cast("int") - _check_digit(body).cast("int"), F.lit(10))
    mixed = permute_digits(body, key, "card")
    new = F.concat(mixed, F.pmod(_check_digit(mixed).cast("int") + gap, F.lit(10)).cast("string"))
    return F.when((gap == 0) | (n == 16), _refill(value, new)).otherwise(value)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, its first four characters last and A to Z as 10 to 35."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    number = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(
        F.split(moved, ""), F.lit(0), lambda a, c: (a * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97
    )


def _iban(value: Column, key: str) -> Column:
    """Valid account numbers get other digits and stay valid; others stay as they are."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = F.substr(F.regexp_replace(plain, "[^0-9]", ""), F.lit(3))
    mixed = permute_digits(digits, key, "iban")
    check = 98 - _remainder(_refill(plain, F.concat(F.lit("00"), mixed)))
    new = _refill(value, F.concat(F.lpad(check.cast("string"), 2, "0"), mixed))
    return F.when((F.length(digits) >= 2) & (_remainder(plain) == 1), new).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Other digits after the calling code."""
    code = F.regexp_extract(value, CALLING_CODE, 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _refill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "number")))


def _ipv6(value: Column, key: str) -> Column:
    """An address within the block for examples; one for all ways to write the same."""
    groups = lambda i: F.filter(F.split(F.coalesce(F.get(F.split(F.lower(value), "::"), F.lit(i)), F.lit("")), ":"), lambda g: g != "")
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(groups(0)) - F.size(groups(1)))
    written = F.array_join(F.transform(F.concat(groups(0), zeros, groups(1)), lambda g: F.lpad(g, 4, "0")), ":")
    keyed = F.sha2(F.concat_ws("|", F.lit(key), F.lit("ipv6"), written), 256)
    return F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(keyed, 1 + 4 * i, 4)) for i in range(6)))


def _date(value: Column, key: str) -> Column:
    """Real dates within the 400 years; any other string stays as it is."""

    def within(pattern: str) -> Column:
        day = F.try_to_date(value, pattern)
        number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
        sizes = tuple(F.lit(n) for n in DAY_FACTORS)
        mixed = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, sizes, key, "date").cast("int"))
        return F.when(number.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1), F.date_format(mixed, pattern))

    return F.coalesce(F.when(value.contains("/"), within("dd/MM/yyyy")).otherwise(within("yyyy-MM-dd")), value)


def _ip(value: Column, key: str) -> Column:
    """Four numbers up to 255; any other string, such as a version, stays."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    mixed = permute(number, (F.lit(65536), F.lit(65536)), key, "ip")
    parts = F.transform(F.lit([24, 16, 8, 0]), lambda s: F.pmod(F.floor(mixed / F.pow(F.lit(2), s)), F.lit(256)).cast("string"))
    return F.when(F.forall(octets, lambda o: o < 256), F.array_join(parts, ".")).otherwise(value)


def _token(value: Column, key: str) -> Column:
    """As many hexadecimal digits, in upper case if the token is."""
    parts = F.sequence(F.lit(1), F.ceil(F.length(value) / 128).cast("int"))
    # The number of the part is left out of the first.
    digest = lambda i: F.sha2(F.concat_ws("|", F.lit(key), F.lit("token"), F.lower(value), F.when(i > 1, i.cast("string"))), 512)
    mixed = F.substr(F.array_join(F.transform(parts, digest), ""), F.lit(1), F.length(value))
    return F.when(value.rlike("[A-F]") & ~value.rlike("[a-f]"), F.upper(mixed)).otherwise(mixed)


def _pseudonym(kind: Column, value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    keyed = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(value)), 512)
    return (
        F.when(kind == "email", F.concat(F.lit("u"), F.substring(keyed, 1, 16), F.lit("@example.org")))
        .when(kind == "token", _token(value, key))
        .when(kind == "ip", _ip(value, key))
        .when(kind == "ipv6", _ipv6(value, key))
        .when(kind == "iban", _iban(value, key))
        .when(kind == "phone", _phone(value, key))
        .when(kind == "date", _date(value, key))
        .when(kind == "card", _card(value, key))
        .otherwise(_refill(value, permute_digits(digits, key, "number")))
    )


def _kind(value: Column) -> Column:
    """The kind of a found value, told by its characters."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.startswith("+") | value.rlike(r"^(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"), "phone")
        .when(value.rlike(r"^[0-9a-fA-F]{32,}$"), "token")
        .when(value.contains(":"), "ipv6")
        .when(value.rlike("^[A-Z]"), "iban")
        .when(value.contains("."), "ip")
        .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|/"), "date")
        .when(value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "social")
        .otherwise("card")
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in every text.

    Returns ``doc_id, text`` and ``found``, an array of ``kind, value,
    pseudonym`` in order of appearance; values that are not valid, such as dates
    that do not exist, are listed with themselves as pseudonym.  The same value
    gets the same pseudonym in every document processed with one ``key``.  NULL
    texts stay NULL.
    """
    pattern = "|".join(PATTERNS.values())
    # Every kind of value has a digit or an @.
    hits = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = F.transform(
        "values",
        lambda v: F.struct(_kind(v).alias("kind"), v.alias("value"), _pseudonym(_kind(v), v, key).alias("pseudonym")),
    )
    between = F.split("text", pattern, -1)
    joined = F.array_join(
        F.zip_with(between, "found", lambda rest, f: F.concat(rest, F.coalesce(f["pseudonym"], F.lit("")))), ""
    )
    nothing = F.array().cast("array<struct<kind:string,value:string,pseudonym:string>>")
    return (
        documents.select("doc_id", "text", F.coalesce(hits, F.array().cast("array<string>")).alias("values"))
        .select("doc_id", "text", F.when(F.size("values") > 0, found).otherwise(nothing).alias("found"))
        .select("doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"), "found")
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were.

    The key is the session's ``spark.cartera.pseudonym.key``.  Without it a random one
    is drawn, so values are linked within the result but not with other results.
    """
    key = spark.conf.get("spark.cartera.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymize(read_table(spark, sf_dir, "documents"), key).select(
        "doc_id",
        "text",
        F.size(F.filter("found", lambda f: f["value"] != f["pseudonym"])).alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("found", lambda f: f["kind"]))), ",").alias("kinds"),
    )
