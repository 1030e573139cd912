"""Candidate PII span extraction and the weak labeling functions that vote on each span.

A labeler returns 1 for PII, -1 for non-PII and 0 to abstain. Labelers can be noisy: the `pii`
module estimates their accuracy from the agreement between them.

The regexes run in linear time. They only start matching at the beginning of a run of their
characters, and repeat groups with possessive quantifiers, which also avoids recursion in Java's
regex engine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddwood.functions.lists import let, record
from oddwood.llm.expressions import prefix_totals

CONTEXT_CHARS = 40

# Gazetteers: common given and family names, and words indicating a capitalised pair isn't a person.
GIVEN_NAMES = """
    Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma
    Francisco George James Jane Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Klaus Laura
    Linda Lucas Manuel Maria María Marie Mark Mary Michael Michel Mohammed Monika Nicolas Olivia
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia
    García González Hernández Johnson Jones Khan Kim Kumar López Martin Martínez Meyer Miller Moreau
    Müller Nguyen Patel Pérez Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang
    Weber Williams Wilson Zhang
""".split()
IMPERSONAL_WORDS = """
    Airport Avenue Bank Bridge Church City College Company County Foundation General Hospital Hotel
    Institute Island Lake Library License Museum National New Park Public River Road Saint School
    Square State Station Street The United University
""".split()

# Context words indicating that the following number or name is not PII.
IMPERSONAL_CUES = """
    barcode build checksum commit digest doi hash invoice isbn order release revision serial sha1
    sha256 sku tracking version
""".split()

_EMAIL_CONTEXT_WORDS = "contact correo courriel email mail write"
_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon teléfono téléphone"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PLACEHOLDER_PATTERN = (
    r"(?i)^(\p{L}++) \1$|^\D*+(\d)(?:\D*+\2)++\D*+$|x{5}|changeme|^your[_-]"
)


def _build_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Return whether `value` has 12 to 19 digits and passes the Luhn check."""

    def is_valid(reversed_digits: Column) -> Column:
        def luhn_term(pos: Column) -> Column:
            digit = F.substring(reversed_digits, pos, 1)
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

        positions = F.sequence(F.lit(1), F.length(reversed_digits))
        checksum = F.aggregate(
            positions, F.lit(0), lambda acc, pos: acc + luhn_term(pos)
        )
        return F.length(reversed_digits).between(12, 19) & (checksum % 10 == 0)

    return let(F.reverse(_extract_digits(value)), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end and expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\S"), 0), F.lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type, with its candidate regex and the rules used by the labelers."""

    name: str
    pattern: str
    needs: str | None = "digit"
    """Key of the `_PREFILTERS` check that a text must pass before `pattern` is applied."""
    well_formed: Callable[[Column], Column] | None = None
    certain: bool = False
    """Whether a well-formed match is always treated as PII, regardless of votes."""
    known: str | None = None
    """Regex matching values listed in a gazetteer."""
    cues: str = ""
    """Space-separated context words that often precede a match."""


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        well_formed=lambda value: F.lit(True),
        certain=True,
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        cues=_EMAIL_CONTEXT_WORDS,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=lambda value: value.rlike(
            rf"^(?:(?>{_OCTET_PATTERN}(?:\.|$))){{4}}$"
        ),
        certain=True,
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        well_formed=_is_card_number,
        certain=True,
        # Prefixes and lengths used by the major card networks.
        known=r"^(?:4\d|5[1-5]|6[05])(?:[ -]?\d){14}$|^3[47](?:[ -]?\d){13}$",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        certain=True,
        known=r"^\+(?:1|33|34|44|49|52)",
        cues=_PHONE_CONTEXT_WORDS,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.])[\w.]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        needs="bracket",
        well_formed=lambda value: value.rlike(r"[.)\]] ?[A-Za-z]{2,6}$"),
        cues=_EMAIL_CONTEXT_WORDS,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        well_formed=lambda value: value.rlike(r"^\(?[2-9]\d\d(?:\) ?|[.-])[2-9]"),
        cues=_PHONE_CONTEXT_WORDS,
    ),
    PiiKind(
        "national_id",
        r"(?=\d)(?<![0-9-])\d{3}-\d{2}-\d{4}(?!-?\d)",
        well_formed=lambda value: value.rlike(
            r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"
        ),
        cues="security ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?",
        well_formed=_is_iban,
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="account compte cuenta iban konto",
    ),
    PiiKind(
        "birth_date",
        r"(?=\d)(?<![0-9./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![./-]?\d)",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PiiKind(
        "street",
        r"\d(?<!\w.)\d{0,4} (?:\p{Lu}\p{Ll}++ ){1,3}(?:Ave|Avenue|Drive|Lane|Rd|Road|St|Street)\b",
        known=r" (?:Avenue|Drive|Lane|Road|Street)$",
        cues="address live lives resides ship",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        # API key prefixes of widely used services.
        known=r"^(?:AIza|AKIA|gh[pos]_|glpat-|sk[-_]|xox[abp]-)",
        cues="bearer credential key passwd password secret token",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?!(?:ear|ontact|r|rs?|s) )\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L})",
        needs=None,
        known=rf"^{_build_word_pattern(GIVEN_NAMES)}|{_build_word_pattern(FAMILY_NAMES)}$",
        cues="author contact dear dr mr mrs ms name patient prof regards signed sincerely",
    ),
)

_PREFILTERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("(") | text.contains("["),
}


def _is_preceded_by(words: list[str], match: Column) -> Column:
    """Return whether one of `words` precedes the match, with up to two filler words in between."""
    filler = r"(?:(?:at|is|me|no|number|on|to|us)\W{1,4}){0,2}"
    return match["before"].rlike(
        rf"(?iuU){_build_word_pattern(words)}\W{{1,5}}{filler}\z"
    )


def _format_vote(kind: PiiKind, match: Column) -> Column:
    return 2 * match["well_formed"].cast("int") - 1 if kind.well_formed else F.lit(0)


def _placeholder_vote(kind: PiiKind, match: Column) -> Column:
    return -match["value"].rlike(_PLACEHOLDER_PATTERN).cast("int")


def _known_value_vote(kind: PiiKind, match: Column) -> Column:
    return match["value"].rlike(kind.known).cast("int") if kind.known else F.lit(0)


def _impersonal_word_vote(kind: PiiKind, match: Column) -> Column:
    has_impersonal_word = match["value"].rlike(_build_word_pattern(IMPERSONAL_WORDS))
    return -has_impersonal_word.cast("int") if kind.name == "name" else F.lit(0)


def _personal_cue_vote(kind: PiiKind, match: Column) -> Column:
    # Abstain on placeholders, since they follow the same context words as real values.
    return (
        _is_preceded_by(kind.cues.split(), match)
        & ~match["value"].rlike(_PLACEHOLDER_PATTERN)
    ).cast("int")


def _impersonal_cue_vote(kind: PiiKind, match: Column) -> Column:
    return -_is_preceded_by(IMPERSONAL_CUES, match).cast("int")


def _embedded_vote(kind: PiiKind, match: Column) -> Column:
    is_embedded = match["before"].rlike(r"[\p{L}\d/+]\z") | match["after"].rlike(
        r"^[\p{L}\d/]"
    )
    return -is_embedded.cast("int")


# Two labelers are based on patterns, two on gazetteers and three on the surrounding context.
LABELERS = {
    "format": _format_vote,
    "placeholder": _placeholder_vote,
    "known_value": _known_value_vote,
    "impersonal_word": _impersonal_word_vote,
    "personal_cue": _personal_cue_vote,
    "impersonal_cue": _impersonal_cue_vote,
    "embedded": _embedded_vote,
}

# Additional span features for the final classifier. The labelers do not use them.
SPAN_FEATURES = {
    "long": lambda match: F.length(match["value"]) >= 16,
    "grouped": lambda match: match["value"].rlike(r"\d[ .-]\d"),
    "assigned": lambda match: match["before"].rlike(r"""[:=] ?["']?\z"""),
    "opens_sentence": lambda match: match["before"].rlike(r"(?:^|[.!?\n]) ?\z"),
}


def find_candidates(text: Column) -> Column:
    """Return candidate spans as an array of `(start, kind, end, certain, votes, traits)`.

    `text` must be non-null. Offsets are in code points and `kind` is an index into `KINDS`. Each
    kind contributes its leftmost non-overlapping matches.
    """

    def find_for_kind(kind_idx: int, kind: PiiKind, prefilter_flags: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            return record(
                start=match["start"],
                kind=F.lit(kind_idx),
                end=match["start"] + F.length(match["value"]),
                certain=match["well_formed"] if kind.certain else F.lit(False),
                votes=F.array(*(labeler(kind, match) for labeler in LABELERS.values())),
                traits=F.array(
                    *(feature(match).cast("int") for feature in SPAN_FEATURES.values())
                ),
            )

        candidates = F.transform(_find_matches(text, kind), build_candidate)
        return (
            F.when(prefilter_flags[kind.needs], candidates)
            if kind.needs
            else candidates
        )

    def find_all(prefilter_flags: Column) -> Column:
        spans_by_kind = (
            find_for_kind(i, kind, prefilter_flags) for i, kind in enumerate(KINDS)
        )
        return F.flatten(F.array_compact(F.array(*spans_by_kind)))

    return let(
        record(**{name: check(text) for name, check in _PREFILTERS.items()}), find_all
    )


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Return each match with its offset and context, or null if there are no matches.

    Offsets and context are derived from the gaps between matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(previous_end: Column, i: Column) -> Column:
            value = values[i]
            return record(
                value=value,
                start=previous_end + F.length(gaps[i]),
                before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
                well_formed=(
                    kind.well_formed(value) if kind.well_formed else F.lit(False)
                ),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_totals(segment_lengths), build_match)

    def locate_if_matched(values: Column) -> Column:
        matches = let(
            F.split(text, kind.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_if_matched)
