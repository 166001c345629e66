"""Replace personal data by pseudonyms of the same format.

Every validated value goes through a Feistel network under a secret key.  The
network is a permutation of all values of the format, so equal values get
equal pseudonyms in every document and different values stay different.  Card
and phone numbers are permuted without their separators, so each way to write
a number is linked with the others.  Card numbers keep a valid check digit, network addresses stay addresses and dates
stay dates.  All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.tables import table

KEY_SETTING = "spark.cityflow.pseudonymKey"
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What is looked for, in order of preference.  Secrets are hexadecimal keys of 128 to 16,384 bits.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,4096}+|[0-9A-F]{32,4096}+)(?![0-9A-Za-z])",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d([/.])\d\d\1\d{4})(?!\d)",
    "national": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "card": r"(?<!\d)(?:\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{13,19})(?!\d)",
}
ANY = "|".join(PATTERNS.values())


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _keyed(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 512)


def _number(digest: Column, below: int) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % below


def _shifted(text: Column, digest: Column, letters: int) -> Column:
    """Move every ASCII digit and letter within its own alphabet."""
    def one(i: Column) -> Column:
        c = F.substr(text, i + 1, F.lit(1))
        step = F.conv(F.substr(digest, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = lambda first, size: F.chr((F.ascii(c) - first + step) % size + first)
        return F.when(c.between("0", "9"), moved(48, 10)).when(c.between("a", "z"), moved(97, letters)).when(
            c.between("A", "Z"), moved(65, letters)).otherwise(c)
    return F.when(F.length(text) == 0, "").otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.length(text) - 1), one), ""))


def permuted_text(text: Column, key: str, letters: int = 26) -> Column:
    """A keyed permutation of all strings with the same pattern of digits,
    letters and other characters."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    turn = lambda s, r: F.struct(s["b"].alias("a"), _let(_keyed(key, r, s["b"]), lambda d: _shifted(s["a"], d, letters)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, key: str, high: int, low: int) -> Column:
    """A keyed permutation of the numbers below ``high * low``."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    turn = lambda s, r: F.when(r % 2 == 0, F.struct(((s["a"] + _number(_keyed(key, r, s["b"]), high)) % high).alias("a"), s["b"].alias("b"))
                               ).otherwise(F.struct(s["a"].alias("a"), ((s["b"] + _number(_keyed(key, r, s["a"]), low)) % low).alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10; 0 for a valid number."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by those of ``digits``."""
    def one(i: Column) -> Column:
        c = F.substr(value, i, F.lit(1))
        return F.when(c.between("0", "9"), F.substr(digits, F.length(_bare(F.substr(value, F.lit(1), i))), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), one), "")


def _card(value: Column, key: str) -> Column:
    def renewed(digits: Column) -> Column:
        body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        number = _let(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0")))) % 10).cast("string")))
        return F.when(check_sum(digits) == 0, _let(number, lambda n: _with_digits(value, n))).otherwise(value)
    return _let(_bare(value), renewed)


def _phone(value: Column, key: str) -> Column:
    return _let(permuted_text(_bare(value), key), lambda digits: _with_digits(value, digits))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, "[.]"), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    part = lambda n, size: (F.floor(n / size) % 256).cast("string")
    return _let(permuted_number(number, key, 1 << 16, 1 << 16), lambda n: F.concat_ws(".", *(part(n, 256 ** i) for i in (3, 2, 1, 0))))


def _date(value: Column, key: str) -> Column:
    """Dates of the 73,170 days from 1900-01-01 on change places."""
    first = F.lit("1900-01-01").cast("date")

    def of(layout: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first)
        return _let(day, lambda d: F.when(d.between(0, 270 * 271 - 1), F.date_format(
            F.date_add(first, permuted_number(d, key, 270, 271).cast("int")), layout)).otherwise(value))
    return F.when(value.contains("-"), of("yyyy-MM-dd")).when(value.contains("/"), of("dd/MM/yyyy")).otherwise(of("dd.MM.yyyy"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation
    stays."""
    is_ = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$".replace(r"\2", r"\1"))
    dot = F.length(value) - F.length(F.substring_index(value, ".", -1))
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))
    return (F.when(value.contains("@"), F.concat(permuted_text(F.substr(value, F.lit(1), dot), key), F.substr(value, dot + 1)))
            .when(is_("secret"), permuted_text(value, key, letters=6))
            .when(is_("address"), _address(value, key))
            .when(is_("date"), _date(value, key))
            .when(is_("card"), _card(value, key))
            .otherwise(F.concat(F.substr(value, F.lit(1), country), _phone(F.substr(value, country + 1), key))))


def pseudonymize(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace e-mail addresses, access tokens, network addresses, dates,
    phone, card and national numbers.

    Returns ``doc``, ``text`` and ``n_replaced``, the number of values that
    changed.  A null text stays null.  All other characters stay as they are.
    Repeated rows are all returned.
    """
    # Only texts with a digit or an @ can hold a value.
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    found = F.when(F.col("text").rlike(r"[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    values = rows.withColumn("found", found).withColumn(
        "new", F.when(F.size("found") > 0, F.transform("found", lambda v: pseudonym(v, key))))
    gaps = F.split("text", ANY, -1)
    whole = F.array_join(F.zip_with(gaps, F.array_append("new", F.lit("")), lambda gap, new: F.concat(gap, new)), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return values.select("doc", F.when(F.col("new").isNull(), F.col("text")).otherwise(whole).alias("text"),
                         F.when(F.col("new").isNull(), 0).otherwise(changed).alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table under pseudonyms.

    The key comes from the setting ``spark.cityflow.pseudonymKey``.  Without
    it each call draws a new key: values are then linked within the result but
    not with earlier ones.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymize(table(spark, folder, "documents"), key).withColumnRenamed("doc", "doc_id")
