import datetime
import random
import re

from pyspark.sql import functions as F

from cartera.llm.private import permute, permute_digits, pseudonymize


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()]
    return sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def found(spark, *texts, key="k"):
    rows = list(enumerate(texts))
    out = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), key).orderBy("doc_id").collect()
    return [(r.text, [(f.kind, f.value, f.pseudonym) for f in r.found]) for r in out]


def test_permutations_lose_no_value(spark):
    numbers = spark.range(77 * 13).select(permute(F.col("id"), (F.lit(77), F.lit(13)), "k", "t").alias("x"))
    assert sorted(r.x for r in numbers.collect()) == list(range(1001))
    digits = spark.range(1000).select(permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("x"))
    assert sorted(r.x for r in digits.collect()) == [f"{i:03}" for i in range(1000)]


def test_made_up_personal_data_keeps_its_format(spark):
    text = (
        "Call +1 (017) 555-7713, card 4539 1488 0343 6467 or 4539148803436468; born 1987-02-28 (28/02/1987), "
        "mail jo.34@mail7.example.com from 97.51.17.173, id 123-45-6789, "
        'token = "ede43f42c939b6405768150e0411590525cf889e".'
    )
    (new, values), (again, _) = found(spark, text, "x " + text)
    assert again == "x " + new
    assert [k for k, _, _ in values] == ["phone", "card", "card", "date", "date", "email", "ip", "social", "token"]
    for kind, old, pseudonym in values:
        assert old not in new and pseudonym in new
        if kind != "email":
            assert len(pseudonym) == len(old) or kind == "ip"
        if kind in ("phone", "card", "date", "social"):
            assert re.sub("[0-9]", "9", old) == re.sub("[0-9]", "9", pseudonym)
        if kind == "card":
            assert luhn(old) == luhn(pseudonym)
    dates = [p for k, _, p in values if k == "date"]
    assert datetime.date.fromisoformat(dates[0]) == datetime.datetime.strptime(dates[1], "%d/%m/%Y").date()
    assert all(int(o) < 256 for o in values[6][2].split("."))
    assert found(spark, text, key="other")[0][0] != new


def mod97(iban):
    iban = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def test_formats_of_other_countries_and_lengths(spark):
    # Made-up numbers, and the usual examples of account numbers.
    values = {
        "phone": ["(555) 123-4567", "555-123-4567", "+1 (555) 123-4567", "+15551234567", "+57 301 555 0199", "+351 210 555 019"],
        "card": ["378282246310005", "3782 822463 10005", "4222222222222", "6304000000000000000", "4539 1488 0343 6467"],
        "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "BE68 5390 0754 7034", "FR14 2004 1010 0505 0001 3M02 606",
                 "MT84MALT011000012345MTLCAST001S"],
        "ipv6": ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "2001:db8:85a3::8a2e:370:7334", "fe80::1"],
    }
    pairs = [(kind, value) for kind, same in values.items() for value in same]
    new = {}
    for (kind, value), (text, hits) in zip(pairs, found(spark, *(f"Ask CODE {v} USD, now." for _, v in pairs)), strict=True):
        ((found_kind, old, pseudonym),) = hits
        assert (found_kind, old) == (kind, value) and value not in text and text == f"Ask CODE {pseudonym} USD, now."
        new[value] = pseudonym
        if kind != "ipv6":
            assert re.sub("[0-9]", "9", old) == re.sub("[0-9]", "9", pseudonym)
    digits = lambda value: re.sub("[^0-9]", "", new[value])
    assert digits("(555) 123-4567") == digits("555-123-4567") == digits("+15551234567")[1:]
    assert [new[v].split()[0] for v in values["phone"][4:]] == ["+57", "+351"] and new["+15551234567"].startswith("+1")
    assert all(luhn(digits(v).zfill(20)) for v in values["card"])
    assert digits("378282246310005") == digits("3782 822463 10005")
    assert all(mod97(v) == mod97(new[v]) == 1 for v in values["iban"])
    assert new[values["ipv6"][0]] == new[values["ipv6"][1]] != new["fe80::1"]


def test_nothing_is_left_to_a_plain_search(spark):
    # Made-up values between words, marks and line breaks.
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    kinds = [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"+1 {digits(3)}-{digits(3)}-{digits(4)}",
             lambda: f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
             lambda: f"x{digits(3)}@example.com", lambda: f"fe80:{digits(4)}::{digits(3)}"]
    values = [[rng.choice(kinds)() for _ in range(5)] for _ in range(60)]
    texts = ["".join(rng.choice([" see ", "\n", ", ", " é "]) + v for v in some) for some in values]
    for some, (text, hits) in zip(values, found(spark, *texts), strict=True):
        assert [old for _, old, _ in hits] == some and not [v for v in some if v in text]


def test_tokens_of_any_case_and_length(spark):
    # Made-up access tokens.
    token = "9233a8ecede43f42c939b6405768150e04115905"
    tokens = [token, token.upper(), token * 5, token.upper() * 5, token[:20] + token[20:].upper()]
    new = []
    for text, values in found(spark, *(f'TOKEN = "{t}".' for t in tokens)):
        ((kind, old, pseudonym),) = values
        assert kind == "token" and text == f'TOKEN = "{pseudonym}".'
        assert len(pseudonym) == len(old) and pseudonym.lower() != old.lower()
        new.append(pseudonym)
    assert new[1] == new[0].upper() != new[0] and new[3] == new[2].upper() != new[2]
    assert new[2][:72] != new[2][128:]


def test_texts_without_valid_values_stay(spark):
    texts = ["", None, "version 1.2.3.999", "a[1::2] at 12:34:56, std::a", "GB82 WEST 1234 5698 7654 33", "id 1234567890123", "2023-02-30", "1 2 3 @ b", "x" * 100_000, "9" * 5000, "no data"]
    assert [t for t, _ in found(spark, *texts)] == texts
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string, found int, values int"), "k").count() == 0
