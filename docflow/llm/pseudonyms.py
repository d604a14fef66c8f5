"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
are checked for validity and then permuted by a keyed Feistel network within
their own format: a valid card number becomes another valid card number, a date
another date. Equal values get equal pseudonyms, so documents stay linked, and
different values never share one. Mail addresses and secrets (values after
``password``, ``token`` and the like) have no such order; they get a keyed
digest of the same look. Only built-in functions run, in the JVM.

A number in a domain of ``m * n`` values is split into ``a = x div n`` and
``b = x mod n``. Each round adds a keyed hash of one half to the other, which is
a permutation of the whole domain, so no value needs a second try.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.tables import let

ROUNDS = 4
SECRET_SETTING = "spark.docflow.pseudonym.secret"

CARD = r"\d{4}(?:[ -]?\d{4}){3}(?![\w-])"
PHONE = r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
SSN = r"\d{3}-\d\d-\d{4}(?![\w-])"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
DATE = r"\d{4}-\d\d-\d\d(?![\d-])"
MAIL = r"[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?i:password|passwd|secret|token|api_key) ?[=:] ?[\"']?[0-9a-fA-F]{16,}"
# No match starts inside a word, and each holds one of a few characters.
ANY = rf"(?<![\w.+-])(?:{PHONE}|{CARD}|{SSN}|{ADDRESS}|{DATE}|{SECRET}|{MAIL})"
HINT = "[0-9@=:]"

# Four hundred years of days, a whole cycle of the calendar.
FIRST_DAY, YEARS_DAYS = "1800-01-01", (189, 773)


def permuted(x: Column, m: int, n: int, key: str, kind: str) -> Column:
    """The keyed permutation of ``0 .. m * n - 1`` at ``x``."""

    def turn(h: Column, r: Column) -> Column:
        a = F.pmod(h["a"] + F.pmod(F.xxhash64(F.lit(key), F.lit(kind), r, h["b"]), F.lit(m)), F.lit(m)).cast("long")
        return let(a, lambda a: F.struct(
            a.alias("a"),
            F.pmod(h["b"] + F.pmod(F.xxhash64(F.lit(key), F.lit(kind), -r, a), F.lit(n)), F.lit(n)).cast("long").alias("b"),
        ))

    start = F.struct(F.floor(x / F.lit(n)).cast("long").alias("a"), F.pmod(x, F.lit(n)).cast("long").alias("b"))
    rounds = F.array(*[F.lit(r) for r in range(1, ROUNDS + 1)])
    return F.aggregate(rounds, start, turn, lambda h: h["a"] * F.lit(n).cast("long") + h["b"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def in_format(found: Column, number: Column) -> Column:
    """``number`` (as many digits as ``found`` has) with the separators of ``found``."""
    marks = F.split(F.regexp_replace(found, r"\d", "0"), "")
    marks = F.filter(marks, lambda c: c != "")
    place = lambda i: F.size(F.filter(F.slice(marks, 1, i + 1), lambda c: c == "0"))
    return F.array_join(F.transform(marks, lambda c, i: F.when(c == "0", F.substring(number, place(i), F.lit(1))).otherwise(c)), "")


def check_digit(body: Column) -> Column:
    """The Luhn digit that completes a 15-digit card number."""
    place = F.sequence(F.lit(1), F.lit(15))
    value = lambda i: F.substring(body, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
    total = F.aggregate(F.transform(place, value), F.lit(0), lambda acc, v: acc + F.when(v > 9, v - 9).otherwise(v))
    return F.pmod(10 - F.pmod(total, F.lit(10)), F.lit(10)).cast("int").cast("string")


def card(found: Column, key: str) -> Column:
    def renew(d: Column) -> Column:
        body = F.substring(d, 1, 15)
        new = F.lpad(permuted(body.cast("long"), 10**7, 10**8, key, "card").cast("string"), 15, "0")
        return F.when(check_digit(body) == F.substring(d, 16, 1), let(new, lambda b: F.concat(b, check_digit(b))))

    return let(let(digits(found), renew), lambda new: F.when(new.isNotNull(), in_format(found, new)))


def phone(found: Column, key: str) -> Column:
    """Area codes and exchanges run from 200 to 999. Numbers with a lower area
    code, and others with a lower exchange, are permuted among themselves."""

    def renew(d: Column) -> Column:
        part = lambda start, length: F.substring(d, start, length).cast("long")
        area, exchange, line = part(2, 3), part(5, 3), part(8, 4)

        def among(m: int, n: int, kind: str, areas: int, exchanges: int, count: int) -> Column:
            """Permuted with areas and ``count`` exchanges from the given ones on."""
            x = ((area - areas) * count + exchange - exchanges) * 10_000 + line
            return let(permuted(x, m, n, key, kind), lambda y: F.concat(
                F.lit("1"),
                F.lpad((F.floor(y / (count * 10_000)) + areas).cast("string"), 3, "0"),
                F.lpad((F.pmod(F.floor(y / 10_000), F.lit(count)) + exchanges).cast("string"), 3, "0"),
                F.lpad(F.pmod(y, F.lit(10_000)).cast("string"), 4, "0"),
            ))

        return (
            F.when(area < 200, among(40_000, 50_000, "phone of low area", 0, 0, 1000))
            .when(exchange < 200, among(40_000, 40_000, "phone of low exchange", 200, 0, 200))
            .otherwise(among(80_000, 80_000, "phone", 200, 200, 800))
        )

    return let(let(digits(found), renew), lambda new: in_format(found, new))


def ssn(found: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(found, *p).cast("long") for p in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    x = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9_999 + serial - 1

    def written(y: Column) -> Column:
        place = F.floor(y / (99 * 9_999)) + 1
        return F.concat_ws(
            "-",
            F.lpad((place + F.when(place >= 666, 1).otherwise(0)).cast("string"), 3, "0"),
            F.lpad((F.pmod(F.floor(y / 9_999), F.lit(99)) + 1).cast("string"), 2, "0"),
            F.lpad((F.pmod(y, F.lit(9_999)) + 1).cast("string"), 4, "0"),
        )

    return F.when(valid, let(permuted(x, 898 * 99, 9_999, key, "ssn"), written))


def address(found: Column, key: str) -> Column:
    def renew(p: Column) -> Column:
        x = F.aggregate(p, F.lit(0).cast("long"), lambda acc, v: acc * 256 + v)
        parts = lambda y: F.concat_ws(".", *[F.pmod(F.floor(y / 256**k), F.lit(256)).cast("string") for k in (3, 2, 1, 0)])
        return F.when(F.forall(p, lambda v: v < 256), let(permuted(x, 65_536, 65_536, key, "address"), parts))

    return let(F.split(found, r"\.").cast("array<bigint>"), renew)


def day(found: Column, key: str) -> Column:
    def renew(date: Column) -> Column:
        x = F.datediff(date, F.to_date(F.lit(FIRST_DAY)))
        new = F.date_add(F.to_date(F.lit(FIRST_DAY)), permuted(x, *YEARS_DAYS, key, "date").cast("int"))
        return F.when(x.between(0, YEARS_DAYS[0] * YEARS_DAYS[1] - 1), new.cast("string"))

    return let(found.try_cast("date"), renew)


def mail(found: Column, key: str) -> Column:
    return F.concat(F.lit("user"), F.substring(F.sha2(F.concat(F.lit(f"{key} mail "), F.lower(found)), 256), 1, 12), F.lit("@example.org"))


def secret(found: Column, key: str) -> Column:
    """The name stays, the value becomes a digest of the same length."""
    value = F.regexp_extract(found, "[0-9a-fA-F]+$", 0)
    digest = F.sha2(F.concat(F.lit(f"{key} secret "), value), 512)
    same_length = F.substring(F.repeat(digest, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    return F.concat(F.regexp_replace(found, "[0-9a-fA-F]+$", ""), same_length)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; the match itself where it isn't valid."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    new = (
        F.when(F.contains(found, F.lit("@")), mail(found, key))
        .when(found.rlike("^[A-Za-z]"), secret(found, key))
        .when(F.startswith(found, F.lit("+")), phone(found, key))
        .when(whole(r"\d{3}-\d\d-\d{4}"), ssn(found, key))
        .when(whole(r"\d{4}-\d\d-\d\d"), day(found, key))
        .when(F.contains(found, F.lit(".")), address(found, key))
        .otherwise(card(found, key))
    )
    return F.coalesce(new, found)


def pseudonymized(text: Column, key: str) -> Column:
    """The text with every valid match replaced; null stays null."""
    gaps = F.split(text, ANY, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, key))
    joined = F.array_join(F.zip_with(gaps, new, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")
    return F.when(text.rlike(HINT), joined).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the session's setting
    ``spark.docflow.pseudonym.secret``. Without one, a new secret is drawn for the
    session: values stay linked within its runs, and nobody can undo them later."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """All documents with personal data in ``text`` replaced by pseudonyms.

    Every other column stays, but for ``n_chars``, the text's length, where the
    table has it. Null and empty texts stay as they are, numbers that aren't
    valid too. Repeated rows stay alike. ``key`` is the secret that the
    pseudonyms depend on; another key gives others.
    """
    out = docs.withColumn("text", pseudonymized(F.col("text"), key))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
