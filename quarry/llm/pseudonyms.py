"""Pseudonyms for personal data that keep each value's format and its links.

E-mail addresses, keys, network addresses, dates, payment cards, phone and
social security numbers are found in the text, checked, and permuted by a
keyed Feistel network within their own format: a card number becomes another
valid card number, a date another date.  A permutation never maps two values
to one, so equal values, and only they, stay equal across documents.
Everything is built from SQL expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

logger = logging.getLogger(__name__)

PUBLIC_KEY = "public"
ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
KEY = r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\w)"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{8,15}(?!\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
# No value begins inside a word, and all but e-mail addresses and keys begin with one of
# these characters: testing that first spares most positions of a text all other tests.
_NUMBERS = rf"(?=[\d(+])(?:{'|'.join([ADDRESS, DATE, CARD, PHONE, SOCIAL])})"
ANY = rf"(?<!\w)(?:{EMAIL}|{KEY}|{_NUMBERS})"
ANY_BUT_EMAIL = rf"(?=[\da-fA-F(+])(?<!\w)(?:{KEY}|{_NUMBERS})"

# Length in days of the spans within which dates are permuted, as a product;
# a date keeps its century but for the days around its turn.
_SPAN = (75, 487)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, kind: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)


def _feistel(left: Column, right: Column, mixed, key: str, kind: str) -> Column:
    """Rounds that change one half by a keyed hash of the other; struct of both halves.

    ``mixed(half, noise, side)`` must be a permutation of the half for any noise.
    """

    def step(state: Column, i: Column) -> Column:
        changed_left = F.struct(
            mixed(state.l, _noise(key, kind, i, state.r), 0).alias("l"), state.r.alias("r")
        )
        changed_right = F.struct(
            state.l.alias("l"), mixed(state.r, _noise(key, kind, i, state.l), 1).alias("r")
        )
        return F.when(i % 2 == 0, changed_left).otherwise(changed_right)

    start = F.struct(left.alias("l"), right.alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _permuted_characters(value: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Digits become digits and letters letters of the same case; other characters stay."""

    def moved(c: Column, first: str, size: int, by: Column) -> Column:
        return F.char(F.lit(ord(first)) + (F.ascii(c) - F.lit(ord(first)) + by) % size)

    def mixed(half: Column, noise: Column, side: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(noise, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            return (
                F.when(c.between("0", "9"), moved(c, "0", 10, by))
                .when(c.between("a", "z"), moved(c, "a", letters, by))
                .when(c.between("A", "Z"), moved(c, "A", letters, by))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(
        F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), mixed, key, kind
    )
    return _let(halves, lambda s: F.concat(s.l, s.r))


def _permuted_pair(left: Column, right: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Permutation of the pairs of numbers below ``sizes``."""

    def mixed(half: Column, noise: Column, side: int) -> Column:
        return (half + F.conv(F.substring(noise, 1, 12), 16, 10).cast("long")) % sizes[side]

    return _feistel(left.cast("long"), right.cast("long"), mixed, key, kind)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def put(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(state.text, F.when(digit, F.substring(digits, state.at, F.lit(1))).otherwise(c)).alias("text"),
            (state.at + digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, put, lambda s: s.text)


def _card(value: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        fits = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
        return F.concat(body, fits[0].cast("string"))

    body = F.substring(_digits(value), F.lit(1), F.length(_digits(value)) - 1)
    return _let(_let(_permuted_characters(body, key, "card"), checked), lambda d: _in_format(value, d))


def _number(value: Column, key: str, kind: str) -> Column:
    return _let(_permuted_characters(_digits(value), key, kind), lambda d: _in_format(value, d))


def _until(value: Column, permuted, valid) -> Column:
    """``permuted`` applied again until the result is ``valid``, as ``value`` is.

    This stays one to one among the valid values.  At least half of all results
    are valid, so 64 steps do.
    """
    again = lambda found, _: F.when(valid(found), found).otherwise(permuted(found))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(value), again)


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    left, right = (part[i].cast("int") * 256 + part[i + 1].cast("int") for i in (0, 2))
    numbers = lambda x: (F.floor(x / 256).cast("string"), (x % 256).cast("string"))
    return _let(
        _permuted_pair(left, right, (65536, 65536), key, "address"),
        lambda s: F.concat_ws(".", *numbers(s.l), *numbers(s.r)),
    )


def _date(value: Column, form: str, key: str) -> Column:
    """Another date in the same form; null if ``value`` is none."""
    size = _SPAN[0] * _SPAN[1]
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date"))
    inside = F.pmod(day, F.lit(size))
    return _let(
        _permuted_pair(F.floor(inside / _SPAN[1]), inside % _SPAN[1], _SPAN, key, "date"),
        lambda s: F.date_format(
            F.date_add(F.lit("1900-01-01").cast("date"), (day - inside + s.l * _SPAN[1] + s.r).cast("int")), form
        ),
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails its check."""
    user = F.substring_index(value, "@", 1)
    email = F.concat(_permuted_characters(user, key, "email"), F.substring(value, F.length(user) + 1, F.length(value)))
    octets_fit = F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256)
    forms = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d\d\.": "dd.MM.yyyy"}
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    out = F.when(value.contains("@"), email)
    out = out.when(whole(r"[0-9a-f]{32,64}|[0-9A-F]{32,64}"), _permuted_characters(value, key, "key", 6))
    out = out.when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), F.when(octets_fit, _address(value, key)))
    for start, form in forms.items():
        out = out.when(whole(r"\d{2,4}[-/.]\d\d[-/.]\d{2,4}") & value.rlike(start), _date(value, form, key))
    # Slashed dates are read month first; those that can't be are days first, and stay so.
    day_first = lambda v: v.rlike(r"^(1[3-9]|[23]\d)/")
    out = out.when(
        whole(r"\d\d/\d\d/\d{4}"),
        F.when(
            day_first(value) & F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).isNotNull(),
            _until(value, lambda v: _date(v, "dd/MM/yyyy", key), day_first),
        ).otherwise(_date(value, "MM/dd/yyyy", key)),
    )
    issued = lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$")
    out = out.when(
        whole(r"\d{3}-\d\d-\d{4}"), F.when(issued(value), _until(value, lambda v: _number(v, key, "social"), issued))
    )
    out = out.when(whole(r"[\d -]{13,}") & F.call_function("luhn_check", _digits(value)), _card(value, key))
    out = out.when(whole(PHONE), _number(value, key, "phone"))
    return F.coalesce(out, value)


def _found(text: Column) -> Column:
    """The personal data in ``text``, in order; only texts with an @ are searched for e-mail addresses."""
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains("@"), every(ANY)).otherwise(every(ANY_BUT_EMAIL))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and texts as they are.

    Texts without personal data, empty and null texts come back unchanged.
    The same ``key`` gives the same pseudonyms in every run.
    """
    if key == PUBLIC_KEY:
        logger.warning("pseudonyms use the public key and can be reversed by anyone: set a secret one")
    whole = F.col(text).cast("string")
    found = docs.withColumn("__found", _found(whole))
    between = F.split(whole, ANY, -1)
    replaced = F.transform("__found", lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return found.withColumn(text, F.when(F.size("__found") > 0, joined).otherwise(whole)).drop("__found")


def pseudonymized_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data; the key comes from the session.

    Set ``spark.quarry.pseudonym.key`` to a secret; without it the pseudonyms
    are the same for everyone who runs the library.
    """
    key = spark.conf.get("spark.quarry.pseudonym.key", PUBLIC_KEY)
    return pseudonymize(read_table(spark, data_dir, "documents"), key)
