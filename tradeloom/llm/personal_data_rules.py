"""PII detection rules: regexes that extract candidate spans and labeling functions that vote on them.

A labeling function is a column expression over a candidate's `kind`, `value` and its `before` and `after`
context. It evaluates to 1 for PII, -1 for non-PII, and 0 to abstain.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common names, street types and mail providers in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice Ana Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emma Hans James Jane Jean "
    "Jennifer John José Juan Julia Klaus Laura Linda Louis Luis Maria Marie Mary Michael Nathalie Patricia Paul "
    "Peter Petra Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
SURNAMES = (
    "Bernard Brown Davis Doe Dubois Durand Fernández Fischer García González Johnson Jones López Martin "
    "Martínez Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
# Words that mark a capitalised phrase as a non-person entity, and role-based mailbox names.
INSTITUTIONS = (
    "Airport Avenue Bank College Commons Company Corporation Foundation Hospital Inc Institute License Ltd Museum "
    "Park Public Road School Software Street University"
)
SHARED_MAILBOXES = "admin contact info noreply sales support webmaster"
# Context words that precede a person's name, and those that precede a non-PII number or code.
NAME_CUES = "Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Name Patient Prof Regards Señor Señora Signed"
NON_PII_CUES = "build checksum commit digest hash invoice isbn order release serial sha sku tracking version"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"


class SpanDetector(NamedTuple):
    """A regex for candidate spans, applied only to texts that match the `hint` prefilter.

    If `check` is set, matches that pass it are treated as confirmed PII and the rest are dropped. Otherwise
    the classifier decides.
    """

    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None


def build_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated `words` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def extract_digits(value: Column) -> Column:
    """Remove everything except ASCII digits from `value`."""
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check whether `value` has 13 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.split(F.reverse(extract_digits(value)), ""), compute_luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


# Possessive quantifiers and lookbehinds give the same matches as the plain patterns, but scan long runs of
# characters only once and without recursion.
DETECTORS = {
    "email": SpanDetector(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": SpanDetector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": SpanDetector(r"[0-9](?:[ -]?[0-9])++", "[0-9]", is_card_number),
    "phone": SpanDetector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    "local_phone": SpanDetector(
        r"(?=[(0-9])(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        "[0-9]",
    ),
    "account": SpanDetector(
        r"(?=[A-Z0-9])(?<![\w+.-])(?:[A-Z]{2})?[0-9](?:[ -]?[0-9]){8,31}+(?!\w)",
        "[0-9]",
    ),
    "secret": SpanDetector(
        r"(?<![\w/+-])(?=[\w/+-]{16})(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[\w/+-]++",
        "[0-9]",
    ),
    "spelled_email": SpanDetector(
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]",
    ),
    "address": SpanDetector(
        rf"(?=[0-9])(?<![\w.-])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? {build_word_pattern(STREET_TYPES)}",
        "[0-9]",
    ),
    "name": SpanDetector(
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!{build_word_pattern(NAME_CUES)})"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+(?!\p{L})",
        " ",
    ),
}
CERTAIN_KINDS = [kind for kind, detector in DETECTORS.items() if detector.check]


def build_labelers() -> dict[str, Column]:
    """Build the regex, gazetteer and context labeling functions, keyed by name."""
    cues_by_kind = {
        "email": "contact e-mail email mail write",
        "ip": "address client host ip login",
        "card": "card carte credit karte mastercard payment tarjeta visa",
        "phone": "call cell fax mobile phone tel telefon téléphone teléfono",
        "account": "account card compte cuenta iban konto passport security ssn",
        "secret": "apikey bearer key passwd password secret token",
        "address": "address deliver live lives resides ship",
        "name": NAME_CUES,
    }
    cues_by_kind |= {
        "local_phone": cues_by_kind["phone"],
        "spelled_email": cues_by_kind["email"],
    }
    cue_gap_pattern = r"[^\p{L}\n]*(?:\p{L}+[^\p{L}\n]+){0,2}\z"
    personal_mailbox = rf"(?i)(?:@|at[\])] ?){build_word_pattern(MAIL_PROVIDERS)}"
    shared_mailbox = rf"(?i)^{build_word_pattern(SHARED_MAILBOXES)}"
    return {
        "layout": _vote(
            "value",
            {
                "email": r"\.[A-Za-z]{2,}$",
                "ip": r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
                "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$",
                "phone": r"^\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?[ .0-9-]+$",
                "local_phone": r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}-)[2-9][0-9]{2}-",
                "account": r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[0-9]){11,30})$",
                "spelled_email": r"(?i)(?:dot[\])] ?|\.)[a-z]{2,}$",
            },
            {"secret": r"^(?:\w*[/-]){3}", "name": r"(?<!\S)(\S++) \1(?!\S)"},
        ),
        "placeholder": _vote(
            "value",
            {},
            dict.fromkeys(
                DETECTORS, r"(?i)(.)\1{7}|0123456|12345678|changeme|your[_-]"
            ),
        ),
        "known_start": _vote(
            "value",
            {
                "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
                "secret": "^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[_-]|xox[abp]-)",
                "name": f"^{build_word_pattern(GIVEN_NAMES)}",
            },
            {
                "email": shared_mailbox,
                "spelled_email": shared_mailbox,
                "ip": r"^(?:0|10|127|192\.168|255)\.",
            },
        ),
        "known_end": _vote(
            "value",
            {
                "email": personal_mailbox,
                "spelled_email": personal_mailbox,
                "address": f"{build_word_pattern(STREET_TYPES)}$",
                "name": f"{build_word_pattern(SURNAMES)}$",
            },
            {"name": build_word_pattern(INSTITUTIONS)},
        ),
        "words_before": _vote(
            "before",
            {
                kind: f"(?iu){build_word_pattern(cues)}{cue_gap_pattern}"
                for kind, cues in cues_by_kind.items()
            },
            dict.fromkeys(
                DETECTORS, f"(?i){build_word_pattern(NON_PII_CUES)}{cue_gap_pattern}"
            ),
        ),
        "words_after": _vote(
            "after",
            {
                "name": f"^,? {build_word_pattern('aged born lives said says wrote')}",
                "address": r"^,? (?:Apt|Suite|Unit)\b",
            },
            {
                "name": f"^ {build_word_pattern(INSTITUTIONS)}",
                "account": f"(?i)^ {build_word_pattern('bytes dollars euros items km times')}",
            },
        ),
    }


def build_shape_features() -> dict[str, Column]:
    """Build the low-cardinality features that the classifier uses alongside the kind and votes."""
    length = F.length("value")
    return {
        "length_class": F.least(F.floor(F.log2(length)), F.lit(6)),
        "digit_thirds": F.least(
            F.floor(3 * F.length(extract_digits(F.col("value"))) / length), F.lit(2)
        ),
        "assigned": F.col("before").rlike(r"""[=:] ?["']?\z""").cast("int"),
    }


def _vote(
    column: str,
    positive_patterns: Mapping[str, str],
    negative_patterns: Mapping[str, str],
) -> Column:
    """Return 1 if `column` matches its kind's positive pattern, -1 for the negative, and 0 for both or neither."""

    def matches(patterns: Mapping[str, str]) -> Column:
        is_match = F.lit(False)
        for pattern in dict.fromkeys(patterns.values()):
            kinds = [
                kind
                for kind, kind_pattern in patterns.items()
                if kind_pattern == pattern
            ]
            is_match |= F.col("kind").isin(kinds) & F.col(column).rlike(pattern)
        return is_match.cast("int")

    return matches(positive_patterns) - matches(negative_patterns)
