"""PII formats: how each is detected, validated, encoded as mixed-radix digits and decoded."""

import re
import string
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from settlekit.llm.expressions import let
from settlekit.llm.feistel import make_digit


@dataclass(frozen=True)
class PiiFormat:
    """A PII format whose digits and ASCII letters are each replaced within their character class.

    The prefix and suffix matched by `kept_start` and `kept_end` are preserved. Formats with the
    same `name` share a permutation. Only the first `letters` letters are used, e.g. six for hex.
    """

    name: str
    pattern: str
    kept_start: str = ""
    kept_end: str = ""
    letters: int = 26

    def is_valid(self, value: Column) -> Column:
        """Apply any validation that the regex cannot express."""
        return lit(True)

    def read(self, value: Column) -> Column:
        def to_digit(character: Column) -> Column:
            alphabet = self._alphabet(character)
            return make_digit(F.position(character, alphabet) - 1, length(alphabet))

        return transform(_extract_all(self._part(value, 2), "[0-9A-Za-z]"), to_digit)

    def write(self, value: Column, digits: Column) -> Column:
        """Render `digits` as a string with the same formatting as `value`."""
        body = self._part(value, 2)
        characters = zip_with(
            _extract_all(body, "[0-9A-Za-z]"),
            digits,
            lambda char, digit: substring(
                self._alphabet(char), (digit["value"] + 1).cast("int"), 1
            ),
        )
        body = interleave(split(body, "[0-9A-Za-z]"), characters)
        return concat(self._part(value, 1), body, self._part(value, 3))

    def _part(self, value: Column, group_idx: int) -> Column:
        parts_pattern = rf"(?s)\A({self.kept_start})(.*?)({self.kept_end})\z"
        return regexp_extract(value, parts_pattern, group_idx)

    def _alphabet(self, character: Column) -> Column:
        return (
            when(character <= "9", string.digits)
            .when(character <= "Z", string.ascii_uppercase[: self.letters])
            .otherwise(string.ascii_lowercase[: self.letters])
        )


def interleave(segments: Column, values: Column) -> Column:
    """Join the `segments` of a split string, inserting `values` where the separators were."""
    return concat_ws(
        "",
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


class CardNumber(PiiFormat):
    """A payment card number, validated by Luhn checksum. The check digit is recomputed on write."""

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(value) % 10 == 0

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(body: Column) -> Column:
            return concat_ws(
                "", body, pmod(-self._luhn_sum(concat(body, lit("0"))), 10)
            )

        return let(
            regexp_replace(super().write(value, digits), r"\d$", ""), append_check_digit
        )

    @staticmethod
    def _luhn_sum(number: Column) -> Column:
        def apply_weight(value: Column, position: Column) -> Column:
            product = value * (position % 2 + 1)
            return when(product > 9, product - 9).otherwise(product)

        reversed_digits = reverse(_extract_all(number, r"\d")).cast("array<int>")
        return aggregate(
            transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
        )


class BankAccount(PiiFormat):
    """An IBAN, validated by mod-97 checksum. The check digits are recomputed on write."""

    def is_valid(self, value: Column) -> Column:
        return self._remainder(value) == 1

    def write(self, value: Column, digits: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return overlay(iban, format_string("%02d", 98 - self._remainder(iban)), 3)

        return let(
            overlay(super().write(value, digits), lit("00"), 3), set_check_digits
        )

    @staticmethod
    def _remainder(iban: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            multiplier = when(character <= "9", 10).otherwise(100)
            return (remainder * multiplier + conv(character, 36, 10).cast("int")) % 97

        rotated = regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
        return aggregate(_extract_all(rotated, r"\w"), lit(0), update_remainder)


class NorthAmericanPhone(PiiFormat):
    """A NANP number. Area and exchange codes keep their range: assigned (200-999) or unassigned."""

    def read(self, value: Column) -> Column:
        area, exchange, line = self._fields(value)
        area, exchange = (
            make_digit(
                code - self._least_like(code), when(code < 200, 200).otherwise(800)
            )
            for code in (area, exchange)
        )
        return array(area, make_digit(line, 10_000), exchange)

    def write(self, value: Column, digits: Column) -> Column:
        old_area, old_exchange, _ = self._fields(value)
        area = digits[0]["value"] + self._least_like(old_area)
        exchange = digits[2]["value"] + self._least_like(old_exchange)
        national_number = format_string(
            "%03d%03d%04d", area, exchange, digits[1]["value"]
        )
        formatted = interleave(
            split(self._part(value, 2), r"\d"), _extract_all(national_number, r"\d")
        )
        return concat(self._part(value, 1), formatted)

    @staticmethod
    def _fields(value: Column) -> list[Column]:
        national_number = right(regexp_replace(value, r"\D", ""), lit(10))
        return [
            substring(national_number, *span).cast("int")
            for span in ((1, 3), (4, 3), (7, 4))
        ]

    @staticmethod
    def _least_like(code: Column) -> Column:
        return when(code < 200, 0).otherwise(200)


class SocialSecurityNumber(PiiFormat):
    """A US SSN. The area is 001 to 899, excluding 666; the group and serial are never zero."""

    def read(self, value: Column) -> Column:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        area = area - when(area > 666, 2).otherwise(1)
        return array(
            make_digit(area, 898),
            make_digit(serial - 1, 9_999),
            make_digit(group - 1, 99),
        )

    def write(self, value: Column, digits: Column) -> Column:
        area, serial, group = (digits[i]["value"] + 1 for i in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class IPv4Address(PiiFormat):
    """An IPv4 address. Each octet keeps its number of decimal digits."""

    def read(self, value: Column) -> Column:
        def to_digit(octet: Column) -> Column:
            radix = element_at(lit([10, 90, 156]), length(octet))
            return make_digit(octet.cast("int") - self._least_like(octet), radix)

        return transform(_extract_all(value, r"\d+"), to_digit)

    def write(self, value: Column, digits: Column) -> Column:
        def to_octet(old_octet: Column, digit: Column) -> Column:
            return (self._least_like(old_octet) + digit["value"]).cast("string")

        return concat_ws(".", zip_with(_extract_all(value, r"\d+"), digits, to_octet))

    @staticmethod
    def _least_like(octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), length(octet))


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """A valid date in 1900-2099. Two mixed-radix digits cover these 17 x 4,297 days exactly."""

    layout: str = "yyyy-MM-dd"

    FIRST_DAY = date(1900, 1, 1)
    RADICES = (17, 4_297)

    @classmethod
    def written_as(cls, layout: str) -> "CalendarDate":
        """Create a date format from a layout of `yyyy`, `MM`, `dd` and separators."""
        field_patterns = {"yyyy": r"(?:19|20)\d\d", "MM": r"\d\d", "dd": r"\d\d"}
        pattern = re.sub(
            "|".join(field_patterns),
            lambda match: field_patterns[match[0]],
            re.escape(layout),
        )
        return cls("date", pattern, layout=layout)

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def read(self, value: Column) -> Column:
        days = datediff(self._day(value), lit(self.FIRST_DAY))
        high_radix, low_radix = self.RADICES
        return array(
            make_digit(floor(days / low_radix), high_radix),
            make_digit(days % low_radix, low_radix),
        )

    def write(self, value: Column, digits: Column) -> Column:
        days = digits[0]["value"] * self.RADICES[1] + digits[1]["value"]
        iso_date = date_add(lit(self.FIRST_DAY), days.cast("int")).cast("string")
        replacement = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", replacement)

    def _day(self, value: Column) -> Column:
        fields = [
            substring(value, self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        return concat_ws("-", *fields).try_cast("date")


class DayFirstDate(PiiFormat):
    """A `dd/MM/yyyy` date with a day of 13 or later, which cannot be parsed as month-first.

    Its pseudonym is also such a date, to avoid collisions with the pseudonyms of month-first
    dates. Leap days map to leap days.
    """

    COMMON_YEAR = [date(2001, 1, 1) + timedelta(days) for days in range(365)]
    DAYS = " ".join(f"{day:%d/%m}" for day in COMMON_YEAR if day.day > 12)
    LEAP_DAY = "29/02"

    def is_valid(self, value: Column) -> Column:
        return concat_ws("-", reverse(split(value, "/"))).try_cast("date").isNotNull()

    def read(self, value: Column) -> Column:
        year = substring(value, 7, 4).cast("int")
        days = split(lit(self.DAYS), " ")
        day_digit = make_digit(
            array_position(days, substring(value, 1, 5)) - 1, size(days)
        )
        leap_day_case = when(
            value.startswith(self.LEAP_DAY), array(make_digit((year - 1904) / 4, 49))
        )
        return leap_day_case.otherwise(array(make_digit(year - 1900, 200), day_digit))

    def write(self, value: Column, digits: Column) -> Column:
        year_idx = digits[0]["value"]
        day_month = get(split(lit(self.DAYS), " "), get(digits, 1)["value"].cast("int"))
        leap_date = concat_ws("/", lit(self.LEAP_DAY), 1904 + 4 * year_idx)
        regular_date = concat_ws("/", day_month, 1900 + year_idx)
        return when(value.startswith(self.LEAP_DAY), leap_date).otherwise(regular_date)


# Countries whose IBAN ends in a full group of four, keyed by the number of groups after the check
# digits. Only the country code distinguishes the end of such an IBAN from a trailing number or word.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_FULL_GROUPS = "|".join(
    rf"(?<=(?:{countries})\d\d)(?: [A-Z0-9]{{4}}){{{num_groups}}}"
    for num_groups, countries in _IBAN_GROUPS.items()
)
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"(?::{_HEX}{{1,4}})"
_HAS_DIGIT = r"(?=[A-Fa-f:]{0,38}\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']?: ?["'])"""
)

# Order matters: the first matching format takes precedence.
FORMATS = (
    PiiFormat("secret", _SECRET_LABEL + r"[^\s\"']{6,}", kept_start=_SECRET_LABEL),
    PiiFormat(
        "email",
        r"[\w\p{L}.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        kept_end=r"\.[A-Za-z]+",
    ),
    PiiFormat("access_key", r"A[KS]IA[A-Z0-9]{16}", kept_start=".{4}"),
    BankAccount(
        "bank_account",
        rf"[A-Z]{{2}}(?!00|01|99)\d\d(?:{_FULL_GROUPS}"
        r"|[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        kept_start=".{4}",
    ),
    CardNumber(
        "card",
        # Don't match a preceding year as the first group. Pseudonyms never gain a year-like prefix.
        r"\d{16}|(?!20\d\d \d{4}(?:[ -]\d{4}){3})"
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        kept_start=r"2?\d",
        kept_end=r"\d",
    ),
    SocialSecurityNumber(
        "social_security", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ),
    NorthAmericanPhone(
        "phone",
        r"(?:\+?1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}"
        r"|(?:1[ .-])?(?:[2-9]\d\d[ .-]){2}\d{4}",
        kept_start=r"\+?1|",
    ),
    PiiFormat("phone", r"\+[2-9](?:[ ()-]{0,2}\d){7,14}", kept_start=r"\+\d\d?"),
    IPv4Address("ip_address", rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    PiiFormat(
        "ipv6_address",
        rf"{_HAS_DIGIT}(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"
        rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
        kept_start=".{4}",
        letters=6,
    ),
    PiiFormat(
        "mac_address", rf"{_HAS_DIGIT}{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}", letters=6
    ),
    CalendarDate.written_as("yyyy-MM-dd"),
    CalendarDate.written_as("dd.MM.yyyy"),
    DayFirstDate("day_first_date", r"(?:1[3-9]|2\d|3[01])/\d\d/(?:19|20)\d\d"),
    CalendarDate.written_as("MM/dd/yyyy"),
)
