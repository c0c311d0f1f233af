"""Keyed pseudonyms for personal data that keep the format of what they replace.

Card, phone and social-security numbers, IPv4 addresses and dates are checked, read as a pair of
numbers and permuted by a Feistel network within the pairs that their format allows. So a value
becomes another valid one, the same one in every document, and two values never become one.
E-mail and IPv6 addresses are no such pair and get a keyed digest.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.storage import documents

#: Spark redacts settings with "secret" in their name wherever it lists settings.
KEY_SETTING = "spark.roadtier.pseudonymSecret"
_ROUNDS = 8

#: One alternative for each kind. Possessive groups keep long words from being tried again.
EMAIL = r"(?<![\p{L}\p{M}\w.%+-])[\p{L}\p{M}\w.%+-]++(?<![.])@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
IPV6 = r"(?<![\w:])(?:[23][0-9A-Fa-f]{3}|[Ff][CDEcde][0-9A-Fa-f]{2})(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?:(?=[Tt]\d{2})|(?!-?\w))|(?<![\w/])\d{2}/\d{2}/\d{4}(?!/?\w)|(?<![\w.])\d{2}\.\d{2}\.\d{4}(?!\.?\w)"
#: With spaces only where the text says what the number is.
SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!-?\w)|(?<=(?i:ssn|social security|security number)(?: is)?[: #]{1,3})\d{3} \d{2} \d{4}(?!-?\w)"
PHONE = r"(?<![\w+-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!-?\w)|(?<![\w.,+-])[2-9]\d\d[2-9]\d{6}(?![.,-]?\w)"
ABROAD = r"(?<![\w+-])\+[2-9]\d(?:[ .-]?\d){6,13}(?!-?\w)"
OTHERS = "|".join((EMAIL, IPV4, IPV6, DATE, SSN, PHONE, ABROAD))

#: Beside a card number there may be other numbers, such as its expiry date or code, but no letters.
_CARD_START, _CARD_END = r"(?:(?<![\w-])|(?<=\d-))", r"(?!\w|-[^\W\d])"
#: The usual groups of digits, looked for from every number on; a year is not the first of them.
_GROUPED = r"\d{13,19}|(?!(?:19|20)\d\d[ -])\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}|\d{3}\2\d{3}\2\d{3})"
_LONG = r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}"
#: Digits in any other groups, looked for where no usual card number is.
_LOOSE = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!-?\w)"

#: Dates are permuted within 49 cycles of four years, each with one leap day.
_FIRST_DAY, _CYCLES, _CYCLE_DAYS = "1901-01-01", 49, 1461


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; the digit ``doubled`` places from the right (0 or 1) and every second one from there count twice."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(F.coalesce(v, F.lit(0))))


def _with_pattern(docs: DataFrame, pattern_name: str, cards_name: str) -> DataFrame:
    """Add a column with the pattern that finds personal data in the row's text.

    Only its checksum tells a card number from the numbers around it, and a pattern cannot add. So
    the text's valid card numbers are looked up first and stand in its pattern word for word.
    """

    def cards(text: Column, pattern: str, group: int) -> Column:
        return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda m: _luhn_sum(_digits(m), 1) % 10 == 0)

    def one_of(found: str) -> Column:
        return F.concat(F.lit(f"{_CARD_START}(?:"), F.array_join(found, "|"), F.lit(f"){_CARD_END}"))

    some = F.col("text").rlike(r"\d(?:[ -]?\d){12}")
    usual = F.concat(*[cards(F.col("text"), f"{_CARD_START}(?=({shape}){_CARD_END})", 1) for shape in (_GROUPED, _LONG)])
    docs = docs.withColumn(cards_name, F.when(some, F.array_distinct(usual)))
    rest = F.when(F.size(cards_name) > 0, F.regexp_replace("text", one_of(cards_name), F.lit(","))).otherwise(F.col("text"))
    loose = F.filter(cards(rest, f"{OTHERS}|{_LOOSE}", 0), lambda m: m.rlike(f"^{_LOOSE}$") & ~m.rlike(OTHERS))
    docs = docs.withColumn(cards_name, F.when(some, F.array_distinct(F.concat(cards_name, loose))))
    return docs.withColumn(pattern_name, F.when(F.size(cards_name) > 0, F.concat(F.lit(f"{OTHERS}|"), one_of(cards_name))).otherwise(OTHERS)).drop(cards_name)


def _pair(kind: str, a: Column, size_a: Column, b: Column, size_b: Column) -> Column:
    named = {"kind": F.lit(kind), "a": a, "size_a": size_a, "b": b, "size_b": size_b}
    return F.struct(*[(v if k == "kind" else v.cast("long")).alias(k) for k, v in named.items()])


def _number(kind: str, digits: Column) -> Column:
    """A digit string as two halves."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    return _pair(kind, F.substr(digits, F.lit(1), half), F.pow(F.lit(10.0), half), F.substr(digits, half + 1, rest), F.pow(F.lit(10.0), rest))


def _ssn(digits: Column) -> Column:
    """A social-security number; null for areas 000 and 666, group 00 and serial 0000, which are never given.

    Taxpayer numbers, whose areas start with 9, stay among themselves.
    """
    area, group, serial = (F.substring(digits, *at).cast("int") for at in ((1, 3), (4, 2), (6, 4)))
    rest = ((group - 1) * 9999 + serial - 1, F.lit(99 * 9999))
    pair = F.when(area >= 900, _pair("taxpayer", area - 900, F.lit(100), *rest)).otherwise(_pair("ssn", area - F.when(area > 666, 2).otherwise(1), F.lit(898), *rest))
    return F.when(~area.isin(0, 666) & (group > 0) & (serial > 0), pair)


def _ssn_digits(pair: Column, new: Column) -> Column:
    area = F.when(pair["kind"] == "taxpayer", new["a"] + 900).otherwise(new["a"] + F.when(new["a"] >= 665, 2).otherwise(1))
    parts = ((area, 3), (F.floor(new["b"] / 9999) + 1, 2), (new["b"] % 9999 + 1, 4))
    return F.concat(*[F.lpad(v.cast("string"), F.lit(n), F.lit("0")) for v, n in parts])


def _read(match: Column) -> Column:
    """What a match is, as a pair of numbers below given sizes; null if it is not valid."""
    digits = _digits(match)
    octets = F.split(match, r"\.")
    date = F.when(match.contains("/"), F.concat_ws("-", F.substring(match, 7, 4), F.substring(match, 1, 2), F.substring(match, 4, 2)))
    date = date.when(match.contains("."), F.concat_ws("-", F.substring(match, 7, 4), F.substring(match, 4, 2), F.substring(match, 1, 2))).otherwise(match)
    day = F.datediff(F.try_to_date(date, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    known_day = day.between(0, _CYCLES * _CYCLE_DAYS - 1)
    return (
        F.when(match.contains("@"), _pair("email", F.lit(0), F.lit(1), F.lit(0), F.lit(1)))
        .when(match.contains(":"), _pair("ipv6", F.lit(0), F.lit(1), F.lit(0), F.lit(1)))
        .when(
            match.rlike(rf"^(?:{IPV4})$"),
            F.when(
                F.forall(octets, lambda o: o.cast("int") < 256),
                _pair("ipv4", octets[0].cast("int") * 256 + octets[1].cast("int"), F.lit(65536), octets[2].cast("int") * 256 + octets[3].cast("int"), F.lit(65536)),
            ),
        )
        .when(match.rlike(rf"^(?:{DATE})$"), F.when(known_day, _pair("date", F.floor(day / _CYCLE_DAYS), F.lit(_CYCLES), day % _CYCLE_DAYS, F.lit(_CYCLE_DAYS))))
        .when(match.rlike(r"^\d{3}[ -]\d{2}[ -]\d{4}$"), _ssn(digits))
        # Country codes have two digits or so; two stay.
        .when(match.rlike(rf"^(?:{ABROAD})$"), _number("abroad", F.substr(digits, F.lit(3))))
        .when(match.rlike(rf"^(?:{PHONE})$"), _number("phone", F.right(digits, F.lit(10))))
        # The first digit names the network and the last one checks the others.
        .when(_luhn_sum(digits, 1) % 10 == 0, _number("card", F.substr(digits, F.lit(2), F.length(digits) - 2)))
    )


def _permuted(pair: Column, key: Column) -> Column:
    """Eight Feistel rounds: each adds to one number a keyed digest of the other."""

    def step(state: Column, i: Column) -> Column:
        def added(own: str, other: str) -> Column:
            said = F.concat_ws("|", key, pair["kind"], pair["size_a"].cast("string"), i.cast("string"), state[other].cast("string"))
            return F.pmod(state[own] + F.conv(F.substring(F.sha2(said, 256), 1, 14), 16, 10).cast("long"), pair[f"size_{own}"])

        even = i % 2 == 0
        return F.struct(F.when(even, added("a", "b")).otherwise(state["a"]).alias("a"), F.when(even, state["b"]).otherwise(added("b", "a")).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), F.struct(pair["a"].alias("a"), pair["b"].alias("b")), step)


def _padded(pair: Column, new: Column) -> Column:
    """Both halves as digits, as long as they were."""
    width = lambda size: (F.length(size.cast("string")) - 1).cast("int")
    return F.concat(F.lpad(new["a"].cast("string"), width(pair["size_a"]), F.lit("0")), F.lpad(new["b"].cast("string"), width(pair["size_b"]), F.lit("0")))


def _in_format(match: Column, digits: Column) -> Column:
    """``match`` with its last digits replaced by ``digits`` and everything else in its place."""
    skipped = F.length(_digits(match)) - F.length(digits)

    def put(char: Column, i: Column) -> Column:
        number = F.length(_digits(F.substr(match, F.lit(1), i + 1))) - skipped
        return F.when(char.rlike(r"\d") & (number > 0), F.substr(digits, number, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(match, ""), put), "")


def _written(match: Column, pair: Column, new: Column, key: Column) -> Column:
    octet = lambda half: F.concat_ws(".", F.floor(half / 256).cast("string"), (half % 256).cast("string"))
    date = F.date_add(F.lit(_FIRST_DAY).cast("date"), (new["a"] * _CYCLE_DAYS + new["b"]).cast("int"))
    body = F.concat(F.left(_digits(match), F.lit(1)), _padded(pair, new))
    card = F.concat(F.substring(body, 2, 18), F.pmod(-_luhn_sum(body, 0), F.lit(10)).cast("string"))
    said = F.sha2(F.concat_ws("|", key, F.lower(match)), 256)
    dated = lambda form: F.date_format(date, form)
    return (
        F.when(pair.isNull(), match)
        .when(pair["kind"] == "email", F.concat(F.lit("user-"), F.substring(said, 1, 16), F.lit("@example.invalid")))
        .when(pair["kind"] == "ipv4", F.concat_ws(".", octet(new["a"]), octet(new["b"])))
        .when(pair["kind"] == "date", F.when(match.contains("/"), dated("MM/dd/yyyy")).when(match.contains("."), dated("dd.MM.yyyy")).otherwise(dated("yyyy-MM-dd")))
        .when(pair["kind"] == "ipv6", F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(said, i, 4)) for i in range(1, 25, 4)]))
        .when(pair["kind"].isin("ssn", "taxpayer"), _in_format(match, _ssn_digits(pair, new)))
        .when(pair["kind"] == "card", _in_format(match, card))
        .otherwise(_in_format(match, _padded(pair, new)))
    )


def _free_name(docs: DataFrame, name: str) -> str:
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _hidden(spark: SparkSession, key: str) -> Column:
    """The key as a one-row table: plans, and logs that hold them, name its column but not its value."""
    return spark.sql(f"SELECT * FROM VALUES (X'{key.encode().hex()}') AS t(secret)").select(F.col("secret").cast("string")).scalar()


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in texts by keyed pseudonyms.

    ``docs`` needs text; all columns are kept, and n_replaced (int) is added or replaced. What looks
    like a number or date but fails its check (Luhn sum, octets below 256, a day from 1901 to 2096, a social-security number that can be given)
    stays as it is, as do all other characters. A null text stays null with n_replaced 0.
    """
    pattern, cards, written, secret = (_free_name(docs, name) for name in ("_pattern", "_cards", "_written", "_secret"))
    # Most texts hold neither an @ nor enough digits and are passed by after one cheap look.
    candidate = F.col("text").rlike(r"@|\d[ ./()-]{0,2}\d|:[0-9A-Fa-f]{0,4}:")
    matches = F.when(candidate, F.regexp_extract_all("text", F.col(pattern), F.lit(0)))
    key_column = F.col(secret)
    read = F.transform(matches, lambda m: F.struct(m.alias("match"), _read(m).alias("pair")))
    moved = F.transform(read, lambda r: F.struct(r["match"].alias("match"), r["pair"].alias("pair"), _permuted(r["pair"], key_column).alias("new")))
    done = F.transform(moved, lambda r: F.struct(_written(r["match"], r["pair"], r["new"], key_column).alias("text"), r["pair"].isNotNull().alias("valid")))
    found = _with_pattern(docs.withColumn(secret, _hidden(docs.sparkSession, key)), pattern, cards).withColumn(written, done)
    joined = F.zip_with(F.split("text", F.col(pattern), -1), F.col(f"{written}.text"), lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))))
    return (
        found.withColumn("n_replaced", F.coalesce(F.size(F.filter(written, lambda w: w["valid"])), F.lit(0)))
        .withColumn("n_replaced", F.greatest("n_replaced", F.lit(0)))
        .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join(joined, "")).otherwise(F.col("text")))
        .drop(written, pattern, secret)
    )


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The key is the session's KEY_SETTING. Without one, a random key is used that nobody keeps: equal
    values are linked within this result, but not with those of other runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(documents(spark, data_dir).select("doc_id", "text"), key)
