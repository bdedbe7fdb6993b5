"""PII type definitions: candidate patterns, validators and labeling rules.

Patterns use Java regex syntax. They use possessive quantifiers and only match from the start of
a character run, so text of any length is matched in linear time and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and family names in English, German, French and Spanish.
PERSON_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas
    Manuel Maria María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia
    Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
    Becker Bernard Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Johnson
    Jones López Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider
    Smith Taylor Wagner Weber Williams Wilson
"""

# Words indicating that a capitalised phrase names a place, an organisation or a document.
NON_PERSON_NAME_WORDS = """
    Airport Avenue Bank Church City College Company Corporation County Foundation Hospital Hotel
    Inc Institute Island Lake Library License Ltd Museum Park Road Saint San School Square Station
    Street University
"""

# Role-based (non-personal) mailboxes and major consumer email providers.
ROLE_MAILBOXES = (
    "abuse admin contact help info noreply no-reply postmaster sales support webmaster"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"

# IBAN country codes and card issuer prefixes.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
CARD_ISSUER_PATTERN = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"

# Context keywords indicating that the number that follows is not PII.
NON_PII_NUMBER_KEYWORDS = """
    article build ean invoice isbn order part reference release serial sku ticket timestamp
    tracking version
"""

# Context keywords that precede a phone number, an email address, a card or account, or a name.
_PHONE_KEYWORDS = "appeler call cell fax handy llamar mobile móvil phone tel telefon teléfono téléphone"
_EMAIL_KEYWORDS = "contact correo courriel e-mail email kontakt mail reach write"
_CARD_KEYWORDS = (
    "account amex card carte compte cuenta debit karte konto mastercard tarjeta visa"
)
_NAME_KEYWORDS = (
    "dear dr frau herr madame monsieur mr mrs ms name señor señora signed sincerely"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN_PATTERN = "[0-9](?:[ -]?[0-9])++"
_CARD_FORMAT_PATTERN = r"^(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})$"
_PLACEHOLDER_DIGITS_PATTERN = r"(\d)(?:\D?\1){7}|1\D?2\D?3\D?4\D?5\D?6\D?7\D?8\D?9\D?0"


def build_keyword_pattern(keywords: str) -> str:
    """Build a case-insensitive, whole-word regex for any of the whitespace-separated keywords."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum, returning null unless the value has 12 to 19 digits."""

    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    is_valid = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(12, 19), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the matches of `pattern` that pass the `admits` validator. If `clue` is set,
    only texts that pass that `PREFILTERS` entry are searched. If `certain` is true, candidates are
    reported regardless of the votes. `form` and `gazetteer` are (positive, negative) regex pairs
    applied to the candidate; `cues` holds (positive, negative) keywords for the preceding text.
    """

    name: str
    pattern: str
    clue: str | None
    certain: bool = False
    admits: Callable[[Column], Column] | None = None
    checksum: Callable[[Column], Column] | None = None
    form: tuple[str | None, str | None] = (None, None)
    gazetteer: tuple[str | None, str | None] = (None, None)
    cues: tuple[str | None, str | None] = (None, None)


PREFILTERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("[") | text.contains("("),
}

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        certain=True,
        form=(r"\.[A-Za-z]{2,12}$", r"(?i)\.(?:\d+|gif|jpg|png|svg)$"),
        gazetteer=(
            build_keyword_pattern(MAIL_PROVIDERS + PERSON_NAMES),
            f"^{build_keyword_pattern(ROLE_MAILBOXES)}@",
        ),
        cues=(_EMAIL_KEYWORDS, "clone install scp ssh"),
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        "digit",
        certain=True,
        admits=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        form=(r"^[1-9]\d{1,2}(?:\.(?:0|[1-9]\d{0,2})){3}$", r"^\d\.\d\.|\b0\d"),
        gazetteer=(None, r"^(?:0|10|127|169\.254|192\.168|255)\."),
        cues=(
            "address client from host ip login visitor",
            "chapter release section v version",
        ),
    ),
    PiiType(
        "card",
        _DIGIT_RUN_PATTERN,
        "digit",
        certain=True,
        admits=_passes_luhn,
        checksum=_passes_luhn,
        form=(_CARD_FORMAT_PATTERN, _PLACEHOLDER_DIGITS_PATTERN),
        gazetteer=(CARD_ISSUER_PATTERN, None),
        cues=(_CARD_KEYWORDS, NON_PII_NUMBER_KEYWORDS),
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        certain=True,
        admits=lambda value: F.length(_extract_digits(value)).between(9, 15),
        form=(r"^\+[1-9]\d{0,2}[ (-]", r"^\+0|^\+\d+\.\d+$"),
        gazetteer=(r"^\+(?:1|3[1-49]|4[1349]|5[2457]|61|8[16]|91)", None),
        cues=(_PHONE_KEYWORDS, NON_PII_NUMBER_KEYWORDS),
    ),
    PiiType(
        "account",
        _DIGIT_RUN_PATTERN,
        "digit",
        admits=lambda value: ~_passes_luhn(value),
        form=(r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$", _PLACEHOLDER_DIGITS_PATTERN),
        cues=(_CARD_KEYWORDS, NON_PII_NUMBER_KEYWORDS),
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "digit",
        checksum=_passes_mod_97,
        gazetteer=(f"^(?:{'|'.join(IBAN_COUNTRIES.split())})", None),
        cues=(
            "account bank compte cuenta iban konto transfer",
            NON_PII_NUMBER_KEYWORDS,
        ),
    ),
    PiiType(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?<![\d)] .)\d{1,4}\)?[ ./-]\d{3,4}[ .-]?\d{3,4}(?![.-]?\w| \d)",
        "digit",
        form=(
            r"^(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}$|^\d{3}\.\d{3}\.\d{4}$",
            _PLACEHOLDER_DIGITS_PATTERN,
        ),
        gazetteer=(None, r"^\(?0?8(?:00|33|44|55|66|77|88)\b"),
        cues=(_PHONE_KEYWORDS, NON_PII_NUMBER_KEYWORDS),
    ),
    PiiType(
        "national_id",
        r"\d(?<![\w.-].)\d\d([ -]?)\d\d\1\d{4}(?![.-]?\w)",
        "digit",
        form=(r"^\d{3}-\d\d-\d{4}$", _PLACEHOLDER_DIGITS_PATTERN),
        gazetteer=(None, r"^(?:000|666)|^\d{3}\D?00|0000$"),
        cues=("dni id insurance passport security ssn tax", NON_PII_NUMBER_KEYWORDS),
    ),
    PiiType(
        "birth_date",
        r"\d(?<!\w.)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})\b",
        "digit",
        form=(None, r"^\d{4}-(?:00|1[3-9]|[2-9]\d)|\b(?:1[0-8]|2[1-9]|[03-9]\d)\d\d\b"),
        cues=(
            "birth birthday born dob geboren nacida nacido naissance né née",
            "founded updated",
        ),
    ),
    PiiType(
        "address",
        r"\d(?<![\w.-].)\d{0,4}(?: \p{Lu}\p{Ll}++){1,3} "
        r"(?:Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Way)\b",
        "digit",
        gazetteer=(
            build_keyword_pattern("Ave Avenue Blvd Boulevard Lane Rd Road St Street")
            + "$",
            None,
        ),
        cues=("address at home lives resides ship", "headquarters museum office"),
    ),
    PiiType(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++",
        "bracket",
        form=(r"[. \])][A-Za-z]{2,12}$", None),
        gazetteer=(
            build_keyword_pattern(MAIL_PROVIDERS + PERSON_NAMES),
            f"^{build_keyword_pattern(ROLE_MAILBOXES)}",
        ),
        cues=(_EMAIL_KEYWORDS, None),
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        r"(?<!Call|Contact|Dear|Dr|Frau|Hello|Herr|Madame|Monsieur|Mr|Mrs|Ms|Señor|Señora|The)"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}",
        None,
        form=(None, r"^(\S++) \1\b|\p{L}{20}"),
        gazetteer=(
            build_keyword_pattern(PERSON_NAMES),
            build_keyword_pattern(NON_PERSON_NAME_WORDS),
        ),
        cues=(_NAME_KEYWORDS, None),
    ),
)
