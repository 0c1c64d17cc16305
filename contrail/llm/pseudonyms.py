"""Replace personal data by keyed pseudonyms of the same format.

Card and account numbers, US social security numbers, phone numbers, IP addresses, dates and mail addresses are found by
pattern and validated. Each value goes through a Feistel network that permutes the values of its format
under a secret key: the same value gets the same pseudonym in every document, two
values never share one, and checks such as a card's last digit still hold.
"""

from __future__ import annotations

import hmac
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import free_name

ROUNDS = 8
MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
# A gap between groups of digits, behind which no date starts.
GAP = r"[ ./-](?!(?:19|20)[0-9]{2}-[0-9]|[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2})"
# With a country code: in groups of three or four digits, in pairs, and in other groups.
PHONE = (
    r"\+[0-9]{1,3}(?:[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
    rf"|[ .-]?(?:\(0\) ?)?[0-9]{{1,3}}(?:{GAP}[0-9]{{2}}){{3,4}}"
    rf"|[ .-]?(?:\(0\) ?)?(?:\([0-9]{{1,5}}\)|[0-9]{{1,5}})(?:(?:{GAP}[0-9]{{2,4}}){{2,3}}|{GAP}[0-9]{{5,9}}))(?![0-9])"
)
# Without one: ten digits as 3-3-4, or 9 to 12 digits after a leading 0.
NATIONAL_PHONE = (
    r"(?<![0-9])(?:\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?|[2-9][0-9]{2}[ .-][0-9]{3}[ .-])[0-9]{4}(?![0-9])"
    r"|(?<![0-9]|[0-9][.,])(?:0[1-9](?:[ .-][0-9]{2}){4}|(?:0[1-9][0-9]{1,3}|\(0[1-9][0-9]{1,3}\))[ -][0-9]{3,4}[ -][0-9]{3,4}"
    r"|(?:0[1-9]|\(0[1-9]\))[ /-][0-9]{7,8}|(?:0[1-9][0-9]{1,2}|\(0[1-9][0-9]{1,2}\))[ /-]{0,2}[0-9]{6,8}"
    r"|(?:0[1-9][0-9]{3,4}|\(0[1-9][0-9]{3,4}\))[ /-]{0,2}[0-9]{4,6})(?![0-9])"
)
CARD = r"(?<![0-9])[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[ -]?[0-9]{6}[ -]?[0-9]{4,5})(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}([./])[0-9]{1,2}\1(?:19|20)[0-9]{2})(?![0-9])"
MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
WRITTEN_DATE = rf"\b{MONTH} [0-9]{{1,2}},? (?:19|20)[0-9]{{2}}(?![0-9])|(?<![0-9])[0-9]{{1,2}} {MONTH} (?:19|20)[0-9]{{2}}(?![0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
# International account numbers, in one piece or in groups of four. A group of letters only stands before one with a digit.
ACCOUNT = (
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: (?=[A-Z]{0,3}[0-9]|[A-Z]{4} [A-Z]{0,3}[0-9])[A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
)
# Eight groups, or fewer around a double colon with a digit somewhere.
ADDRESS_6 = (
    r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f:]{0,38}[0-9])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![0-9A-Za-z:]|\.[0-9])"
)
# The back reference in DATE is the only group that captures.
ANY = "|".join((MAIL, PHONE, ADDRESS, DATE, SOCIAL_SECURITY, CARD, NATIONAL_PHONE, WRITTEN_DATE, ACCOUNT, ADDRESS_6))

# 1900-01-01 to 2099-12-31, as a product of two numbers for the two halves of the network.
DAYS = (17, 4297)
# The social security numbers that can be given out: areas 001 to 899 without 666 and groups 01 to 99, and serial numbers.
SOCIAL_SECURITY_NUMBERS = (898 * 99, 9999)


def _digest(key: Column, name: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the format, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", key, F.lit(name), turn.cast("string"), F.lower(half.cast("string"))), 256)


def permute_number(value: Column, sizes: tuple[int, int], key: Column, name: str) -> Column:
    """A keyed permutation of the integers from 0 to sizes[0] * sizes[1] - 1."""
    small, large = (F.lit(n).cast("long") for n in sizes)

    def turn(halves: Column, i: Column) -> Column:
        add = lambda half, other, size: F.pmod(half + F.conv(F.substring(_digest(key, name, i, other), 1, 12), 16, 10).cast("long"), size)
        even = i % 2 == 0
        return F.struct(
            F.when(even, add(halves["a"], halves["b"], small)).otherwise(halves["a"]).alias("a"),
            F.when(even, halves["b"]).otherwise(add(halves["b"], halves["a"], large)).alias("b"),
        )

    start = F.struct(F.floor(value / large).cast("long").alias("a"), F.pmod(value.cast("long"), large).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * large + s["b"])


def _shifted(text: Column, digest: Column) -> Column:
    """text with each digit and ASCII letter moved within its own kind, by amounts from digest; other characters stay."""
    def moved(at: Column) -> Column:
        one = F.substring(text, at, F.lit(1))
        by = F.conv(F.substring(digest, F.pmod(at * 4, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
        within = lambda first, size: F.chr((F.lit(first) + F.pmod(F.ascii(one) - F.lit(first) + by, F.lit(size))).cast("int"))
        return (
            F.when(one.between("0", "9"), within(48, 10)).when(one.between("a", "z"), within(97, 26)).when(one.between("A", "Z"), within(65, 26)).otherwise(one)
        )

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), moved), "")).otherwise(text)


def permute_text(value: Column, key: Column, name: str) -> Column:
    """A keyed permutation of the texts with the same characters but for digits and ASCII letters, each of which keeps its kind and place."""
    cut = F.floor(F.length(value) / 2).cast("int")

    def turn(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, _shifted(halves["a"], _digest(key, name, i, halves["b"]))).otherwise(halves["a"]).alias("a"),
            F.when(even, halves["b"]).otherwise(_shifted(halves["b"], _digest(key, name, i, halves["a"]))).alias("b"),
        )

    start = F.struct(F.substring(value, F.lit(1), cut).alias("a"), F.substring(value, cut + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _in_form(characters: Column, form: Column, kinds: str = "0-9") -> Column:
    """form with its digits (or other kinds) replaced by others, in order; so one number written in several ways keeps one pseudonym."""
    nth = lambda at: F.length(F.regexp_replace(F.substring(form, F.lit(1), at), f"[^{kinds}]", ""))
    old = lambda at: F.substring(form, at, F.lit(1))
    new = lambda at: F.when(old(at).rlike(f"[{kinds}]"), F.substring(characters, nth(at), F.lit(1))).otherwise(old(at))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), new), "")


def _card(value: Column, digits: Column, key: Column) -> Column:
    """Another card number with the same first digit, grouping and a valid last digit."""
    first, last = F.substring(digits, F.lit(1), F.lit(1)), F.length(digits)
    body = F.concat(first, permute_text(F.substring(digits, F.lit(2), last - 2), key, "card"))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    return _in_form(F.concat(body, F.element_at(check, 1).cast("string")), value)


def _phone(value: Column, digits: Column, key: Column) -> Column:
    """Another phone number with the same country code or leading 0, and the same grouping."""
    code = F.length(F.regexp_extract(value, r"^(?:\+(?=[0-9])|\(?(?=0))(0|1|7|[0-9]{1,3}(?=[ ./(-])|[0-9]{2})", 1))
    return _in_form(F.concat(F.substring(digits, F.lit(1), code), permute_text(F.substring(digits, code + 1, F.length(digits)), key, "phone")), value)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    other = permute_number(number, (1 << 16, 1 << 16), key, "address")
    return F.concat_ws(".", *[F.shiftright(other, shift).bitwiseAND(F.lit(255).cast("long")).cast("string") for shift in (24, 16, 8, 0)])


def _social_security(digits: Column, key: Column) -> Column:
    part = lambda start, length: F.substring(digits, F.lit(start), F.lit(length)).cast("long")
    area = part(1, 3)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + part(4, 2) - 1) * 9999 + part(6, 4) - 1
    other = permute_number(number, SOCIAL_SECURITY_NUMBERS, key, "social security")
    place = F.floor(other / (99 * 9999))
    return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1), F.floor(other / 9999) % 99 + 1, other % 9999 + 1)


def _remainder(account: Column) -> Column:
    """The check of an account number: its remainder by 97, with A to Z read as 10 to 35."""
    characters = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, F.lit(1), F.lit(4))), "")
    number = lambda c: F.when(c.between("0", "9"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(characters, lambda c: c != ""), F.lit(0), lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97)


def _account(value: Column, key: Column) -> Column:
    """Another account number of the same country and form with valid check digits; null if those of value aren't."""
    account = F.regexp_replace(value, " ", "")
    country, body = F.substring(account, F.lit(1), F.lit(2)), permute_text(F.substring(account, F.lit(5), F.length(account)), key, "account")
    check = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    return F.when(_remainder(account) == 1, _in_form(F.concat(country, check, body), value, "A-Z0-9"))


def _address_6(value: Column, key: Column) -> Column:
    """Another IPv6 address, written as eight groups; null if value has too many."""
    ends = F.transform(F.split(value, "::"), lambda end: F.filter(F.split(end, ":"), lambda group: group != ""))
    first, last = F.get(ends, F.lit(0)), F.coalesce(F.get(ends, F.lit(1)), F.array().cast("array<string>"))
    missing = 8 - F.size(first) - F.size(last)
    groups = F.transform(F.concat(first, F.array_repeat(F.lit("0"), missing), last), lambda group: F.lpad(group, 4, "0"))
    number = lambda digits: F.conv(digits, 16, -10).cast("long")
    half = lambda start: number(F.array_join(F.slice(groups, start, 4), ""))

    def turn(halves: Column, i: Column) -> Column:
        mixed = lambda one, other: one.bitwiseXOR(number(F.substring(_digest(key, "address 6", i, other), 1, 16)))
        return F.struct(F.when(i % 2 == 0, mixed(halves["a"], halves["b"])).otherwise(halves["a"]).alias("a"),
                        F.when(i % 2 == 0, halves["b"]).otherwise(mixed(halves["b"], halves["a"])).alias("b"))

    start = F.struct(half(1).alias("a"), half(5).alias("b"))
    digits = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(F.lpad(F.hex(s["a"]), 16, "0"), F.lpad(F.hex(s["b"]), 16, "0")))
    written = F.lower(F.regexp_replace(F.regexp_replace(digits, "(.{4})(?=.)", "$1:"), r"\b0{1,3}", ""))
    return F.when(missing.between(0, 8), written)


def _date(value: Column, form: str, key: Column) -> Column:
    """Another day of 1900 to 2099 in the same form; null if value isn't a day in this form."""
    day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
    number = F.datediff(day, F.lit("1900-01-01").cast("date"))
    other = permute_number(number, DAYS, key, "date")
    return F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), other.cast("int")), form)


WRITTEN_FORMS = ("MMMM d, yyyy", "MMMM d yyyy", "MMM d, yyyy", "MMM d yyyy", "d MMMM yyyy", "d MMM yyyy")


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value, or null if it fails its format's check."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key, "mail"), F.substring(value, at, F.length(value))))
        .when(value.startswith("+"), F.when(F.length(digits).between(8, 15), _phone(value, digits, key)))
        .when(whole(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"), F.when(F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255), _address(value, key)))
        .when(whole("[0-9]{4}-[0-9]{2}-[0-9]{2}"), _date(value, "yyyy-MM-dd", key))
        .when(whole(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"), _date(value, "dd.MM.yyyy", key))
        .when(whole("[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)))
        .when(whole("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), _date(value, "yyyy-M-d", key))
        .when(whole(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"), _date(value, "d.M.yyyy", key))
        .when(whole("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"), F.coalesce(_date(value, "d/M/yyyy", key), _date(value, "M/d/yyyy", key)))
        .when(whole(ADDRESS_6), _address_6(value, key))
        .when(whole(SOCIAL_SECURITY), _social_security(digits, key))
        .when(whole(ACCOUNT), _account(value, key))
        .when(value.rlike("[a-z]"), F.coalesce(*[_date(value, form, key) for form in WRITTEN_FORMS]))
        .when(F.length(digits).between(9, 12), _phone(value, digits, key))
        .when(F.length(digits).between(13, 19) & F.call_function("luhn_check", digits), _card(value, digits, key))
    )


def secret_of(key: str | None) -> str:
    """What goes into Spark's plans, and so into its logs, in place of the key. Without a key it is drawn for this run.

    Whoever has it can undo the pseudonyms made with it, but doesn't learn the key.
    """
    return hmac.digest(key.encode(), b"pseudonyms", "sha256").hex() if key else secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str | None = None, counted: str | None = "n_replaced") -> DataFrame:
    """docs with the personal values in `text` replaced, and their number in a column `counted` after the others.

    Pseudonyms only agree between runs that share a key. Without one, a random key is drawn, and nobody can undo them.
    Values that fail their check (a card or account number by its check digits, an address part over
    255, a day that doesn't exist) stay as they are. A null text stays null and counts 0; rows keep all other columns.
    If docs has the column `counted`, it is replaced; with None no number is given.
    """
    secret = secret_of(key)
    # One search puts a mark that no text holds around each value; what lies between two marks is a value at every other place.
    mark = f"\x02{secrets.token_hex(8)}\x03"
    # Most texts have neither a digit nor an @, and need no search.
    parts = F.split(F.regexp_replace("text", F.lit(ANY), F.lit(f"{mark}$0{mark}")), mark, -1)
    new = F.transform(parts, lambda part, i: F.struct(part.alias("old"), F.when(i % 2 == 1, pseudonym(part, F.lit(secret))).alias("new")))
    name = free_name(docs, "parts")
    found = docs.withColumn(name, F.when(F.col("text").rlike("[0-9@]"), new))
    text = F.when(F.col(name).isNotNull(), F.array_join(F.transform(name, lambda p: F.coalesce(p["new"], p["old"])), "")).otherwise(F.col("text"))
    others = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if counted is None or c.lower() != counted.lower()]
    count = F.coalesce(F.size(F.filter(name, lambda p: p["new"].isNotNull())), F.lit(0))
    return found.select(*others, *([F.when(F.col(name).isNull(), 0).otherwise(count).alias(counted)] if counted else []))
