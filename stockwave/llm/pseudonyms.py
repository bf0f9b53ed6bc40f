"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

Digits are permuted by a keyed Feistel network whose two halves stay within
their number of digits, so a card number becomes another valid card number, a
phone number another phone number, and equal values stay equal in all
documents. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
ALONE = r"(?<![\p{L}\p{N}_+.-])"  # not inside a longer word or number
ENDS = r"(?![\p{L}\p{N}_]|[.-][0-9])"

#: Phone numbers without a country's code: 3-3-4 digits with one separator, or a leading zero with an area code.
LOCAL = "|".join(
    [ALONE + f"(?:1{sep})?[2-9][0-9]{{2}}{sep}[2-9][0-9]{{2}}{sep}[0-9]{{4}}" + ENDS for sep in (" ", "[.]", "-")]
    + [ALONE + r"0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}" + ENDS]
)

#: Usual groupings of card numbers, to find one among other numbers. They begin as issuers' numbers do, which years do not.
ISSUER = r"(?:[3-6][0-9]{3}|2[2-7][0-9]{2})"
GROUPED = [ISSUER + r"(?:[ -][0-9]{4}){3}", ISSUER + r"[ -][0-9]{6}[ -][0-9]{4,5}", r"[0-9]{13,19}"]
LONGER = [ISSUER + r"(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}"]

#: What counts as personal. Where several fit at one place, the first does.
#: Groups that repeat without a limit are possessive (``*+``): others take a stack frame for each repetition.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]++)++",
    "address": ALONE + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}" + ENDS,
    "date": ALONE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})" + ENDS,
    "social": ALONE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + ENDS,
    "card": ALONE + r"[0-9](?:[ -]?[0-9]){12}[0-9]*+(?:-[0-9]++)*+" + ENDS
    + r"(?: [0-9]++(?:-[0-9]++)*+" + ENDS + ")*+",  # with any numbers beside it
    "phone": r"(?<![\p{L}\p{N}_+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}" + ENDS
    + r"|(?<![\p{L}\p{N}_+])\+[0-9](?:[ .-]?[0-9]){7,13}" + ENDS
    + "|" + LOCAL,
}
AMONG, AMONG_LONGER = (
    f"(?<![0-9])(?:{'|'.join(shapes)})(?![0-9])|{LOCAL}" for shapes in (GROUPED, LONGER + GROUPED)
)
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Days of 400 years, after which the calendar repeats, as a product of two numbers of similar size.
FIRST_DAY, LEFT_DAYS, RIGHT_DAYS = "1800-01-01", 189, 773


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute pairs of numbers below the two sizes: struct of left and right. The key and the kind fix the permutation."""

    def step(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        other = F.when(even, pair["right"]).otherwise(pair["left"])
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), left_size, right_size, turn, other), 256)
        add = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        moved_left = F.when(even, (pair["left"] + add % left_size) % left_size).otherwise(pair["left"])
        moved_right = F.when(even, pair["right"]).otherwise((pair["right"] + add % right_size) % right_size)
        return F.struct(moved_left.alias("left"), moved_right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.char_length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = [F.rpad(F.lit("1"), k + 1, "0").cast("long") for k in (half, n - half)]
    pair = permute(digits.substr(F.lit(1), half), digits.substr(half + 1, n - half), *sizes, key, kind)
    return F.concat(F.lpad(pair["left"].cast("string"), half, "0"), F.lpad(pair["right"].cast("string"), n - half, "0"))


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of digits; of the last digit (doubled=1) or the one before it (0), and every second one further left, the double counts."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 != doubled, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def in_format(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, all else in place."""
    kept = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(kept, F.split(digits, ""), lambda k, d: F.concat(k, F.coalesce(d, F.lit("")))), "")


def is_card(value: Column) -> Column:
    """Whether a value has 13 to 19 digits that pass the Luhn check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.char_length(digits).between(13, 19) & (luhn_sum(digits, 1) % 10 == 0)


def card_or_phone(value: Column, key: str) -> Column:
    """The pseudonym of one card or phone number; other numbers stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_digits(digits.substr(F.lit(1), F.char_length(digits) - 1), key, "card")
    check = F.pmod(-luhn_sum(body, 0), F.lit(10)).cast("string")
    # The first digit stays: it begins the country's code.
    phone = F.concat(F.substring(digits, 1, 1), permute_digits(digits.substr(F.lit(2), F.char_length(digits)), key, "phone"))
    changed = F.when(is_card(value), F.concat(body, check)).when(value.rlike(f"^(?:{PATTERNS['phone']})$"), phone)
    return F.coalesce(in_format(value, changed), value)


def numbers_among(value: Column, key: str) -> Column:
    """Digits in a row with the card and phone numbers among them replaced: struct of new and n, how many were."""
    cards = F.exists(F.regexp_extract_all(value, F.lit(AMONG), F.lit(0)), is_card)
    shape = F.when(is_card(value), F.lit("^.+$")).when(cards, F.lit(AMONG)).otherwise(F.lit(AMONG_LONGER))
    pieces = F.transform(F.regexp_extract_all(value, shape, F.lit(0)), lambda v: F.struct(v.alias("old"), card_or_phone(v, key).alias("new")))
    between = F.split(value, shape, -1)

    def written(found: Column) -> Column:
        whole = F.array_join(F.zip_with(between, found["new"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
        return F.struct(whole.alias("new"), F.size(F.filter(found, lambda c: c["old"] != c["new"])).alias("n"))

    return F.transform(F.array(pieces), written)[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ANY: struct of new and n, the number of values changed.

    A number that fails its check (card, address, date) stays as it is.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_kind = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}

    mark = F.sha2(F.concat_ws("/", F.lit(key), F.lit("email"), F.lower(value)), 256)
    email = F.concat(F.lit("user-"), F.substring(mark, 1, 16), F.lit("@mail.invalid"))

    parts = F.transform(F.split(value, "[.]"), lambda p: p.cast("int"))
    pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
    bytes_ = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
    address = F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *bytes_))

    # A date is written in the order in which it was read.
    orders = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
    read = [F.try_to_date(value, order) for order in orders]
    day = F.coalesce(*read)
    offset = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    pair = permute(F.floor(offset / RIGHT_DAYS), offset % RIGHT_DAYS, F.lit(LEFT_DAYS), F.lit(RIGHT_DAYS), key, "date")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["left"] * RIGHT_DAYS + pair["right"]).cast("int"))
    date = F.when(
        (offset >= 0) & (offset < LEFT_DAYS * RIGHT_DAYS),
        F.coalesce(*[F.when(of.isNotNull(), F.date_format(moved, order)) for of, order in zip(read, orders)]),
    )

    changed = (
        F.when(is_kind["email"], email).when(is_kind["address"], address).when(is_kind["date"], date)
        .when(is_kind["social"], in_format(value, permute_digits(digits, key, "social")))
    )
    new = F.coalesce(changed, value)
    single = F.struct(new.alias("new"), (new != value).cast("int").alias("n"))
    one_value = is_kind["email"] | is_kind["address"] | is_kind["date"] | is_kind["social"]
    return F.when(one_value, single).when(is_kind["card"], numbers_among(value, key)).otherwise(
        F.struct(card_or_phone(value, key).alias("new"), F.lit(1).alias("n"))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Documents with the personal values in ``text`` replaced, and ``n_replaced``, the number of values changed.

    Other columns stay (but for an older n_replaced). The same key gives the
    same pseudonyms in every run and document. A null text stays null; a text
    without personal values stays as it is. A date that is valid both ways
    counts as day first.
    """
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    changed = F.transform(matches, lambda value: pseudonym(value, key))
    found = docs.withColumn("_changed", F.when(text.rlike("[0-9@]") & text.rlike(ANY), changed))
    whole = F.array_join(
        F.zip_with(between, F.col("_changed")["new"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""
    )
    count = F.aggregate("_changed", F.lit(0), lambda total, c: total + c["n"])
    return found.withColumns(
        {"text": F.when(F.col("_changed").isNull(), text).otherwise(whole), "n_replaced": F.when(F.col("_changed").isNull(), 0).otherwise(count).cast("long")}
    ).drop("_changed")
