import datetime
import random
import re

from pyspark.sql import functions as F

from quarry.llm import pseudonyms
from quarry.llm.pseudonyms import _permuted_characters, _permuted_pair, pseudonymize

# Made-up personal data for the test.
TEXT = (
    "Write to jo.Doe7@mail.example.com or +1 (743) 555-3824, card 4111 1111 1111 1111!! born 1984-02-29, "
    'seen 12/31/1999 and 01.02.2003 from 193.195.198.107. token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" '
    "4111111111111111 4111111111111111"
)
CLEAN = ["Version 2.0. of 300.1.2.3, 1234567890123456, 2003-02-30 and 12 of 1,000.", "", None, "a@b", "x" * 100_000]


def run(spark, texts, key="k"):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    return [r.text for r in pseudonymize(df, key).orderBy("doc_id").collect()]


def test_values_change_within_their_format(spark):
    first, again = run(spark, [TEXT, "on " + TEXT])
    assert again == "on " + first
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d+", "9", re.sub(r'"\w+"', "key", t))))
    assert shape(first) == shape(TEXT)
    for value in re.findall(r"\S*\d\S*", TEXT):
        if len(value) > 6:
            assert value not in first, value
    year, month, day = map(int, re.search(r"born (\d+)-(\d+)-(\d+)", first).groups())
    assert datetime.date(year, month, day).year in range(1900, 2001)
    assert all(int(x) < 256 for x in re.search(r"from (\d+)\.(\d+)\.(\d+)\.(\d+)", first).groups())
    cards = re.findall(r"\d{16}", first)
    assert len(set(cards)) == 1 and re.search(r"card ([\d ]+)", first)[1].replace(" ", "") == cards[0]
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(cards[0]))).first()[0]
    assert run(spark, [TEXT], "other") != [first]


def test_other_texts_stay(spark):
    assert run(spark, CLEAN) == CLEAN
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pseudonymize(df, "k").count() == 0


def test_quick_search_finds_what_each_pattern_finds(spark):
    # Made-up texts: pieces of personal data in any order, within words and at the limits of length.
    pieces = [
        "jo.doe@mail.example.com", "@", "a" * 63, "b", "é", "_", " ", " ", " ", ".", "-", "/", "+", "(", ")", "+1 (743) 555-3824",
        "743-555-3824", "+4930123456", "4111 1111 1111 1111", "4111111111111111", "1984-02-29", "12/31/1999", "01.02.2003",
        "193.195.198.107", "123-45-6789", "deadbeef" * 4, "0123ABCD" * 4, "7", "\n",
    ]
    chosen = random.Random(1)
    texts = [None, "", *("".join(chosen.choices(pieces, k=chosen.randint(1, 9))) for _ in range(20_000))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    names = ("EMAIL", "KEY", "ADDRESS", "DATE", "CARD", "PHONE", "SOCIAL")
    each = F.regexp_extract_all("text", F.lit("|".join(getattr(pseudonyms, n) for n in names)), F.lit(0))
    found = df.select("text", each.alias("each"), pseudonyms._found(F.col("text")).alias("found"))
    assert found.filter(~F.col("each").eqNullSafe(F.col("found"))).isEmpty()
    assert found.filter(F.size("found") > 0).count() > 10_000
    assert found.filter(F.size(F.split("text", pseudonyms.ANY, -1)) != F.size("found") + 1).filter("text <> ''").isEmpty()


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("x"))
    changed = numbers.select(_permuted_characters(F.col("x"), "k", "n").alias("y")).distinct()
    assert changed.count() == 10_000 and changed.filter("length(y) <> 4").isEmpty()
    pairs = spark.range(75 * 487).select(_permuted_pair(F.floor(F.col("id") / 487), F.col("id") % 487, (75, 487), "k", "d").alias("p"))
    assert pairs.distinct().count() == 75 * 487


def test_every_form_of_date(spark):
    # Made-up dates: days first, year first with slashes, and impossible ones.
    first, second, third = run(spark, ["born 25/12/1984.", "born 1984/12/25.", "born 31/02/1984 or 1984/13/25."])
    day, month, year = map(int, re.fullmatch(r"born (\d\d)/(\d\d)/(\d{4})\.", first).groups())
    assert day > 12 and datetime.date(year, month, day) != datetime.date(1984, 12, 25)
    year, month, day = map(int, re.fullmatch(r"born (\d{4})/(\d\d)/(\d\d)\.", second).groups())
    assert datetime.date(year, month, day) != datetime.date(1984, 12, 25)
    assert third == "born 31/02/1984 or 1984/13/25."
    # No two days share a pseudonym, whichever way round they are written.
    days = [datetime.date(1980, 1, 1) + datetime.timedelta(i) for i in range(1500)]
    written = {d.strftime(form) for d in days for form in ("%m/%d/%Y", "%d/%m/%Y")}
    assert len(set(run(spark, sorted(written)))) == len(written)


def test_numbers_that_fail_their_check_stay(spark):
    # Made-up numbers: no card, and no social security numbers.
    texts = ["1234-5678-9012-3456", "666-12-3456", "000-12-3456 and 912-12-3456", "123-00-1234"]
    assert run(spark, texts) == texts


def test_social_security_numbers_stay_valid(spark):
    # Made-up numbers for the test.
    numbers = [f"{area:03}-{area % 99 + 1:02}-{area * 7 + 1:04}" for area in range(1, 900) if area != 666]
    changed = run(spark, numbers)
    assert len(set(changed)) == len(numbers) and not set(changed) & set(numbers)
    assert not [n for n in changed if re.search("^(000|666|9)|-00-|-0000$", n) or not re.fullmatch(r"\d{3}-\d\d-\d{4}", n)]
