"""PII detection rules: the regexes that find candidates, and the labelers that vote on them.

Quantifiers are possessive and anchored to the start of a run. This gives the same matches as the
plain patterns, in linear time and without recursion in Java's regex engine on long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    split,
    substring,
    translate,
    when,
)

from starmart.llm.columns import let

# A predicate on a candidate: a struct of the matched ``value`` and its left context, ``before``.
Cue = Callable[[Column], Column]

CONTEXT_CHARS = 40

# Common given names and surnames in English, Spanish, French and German.
GIVEN_NAMES = """
    alice amanda andrea andrew anna antonio barbara brian camille carlos carmen catherine charles
    christopher claire daniel david elizabeth emily emma francisco george hans isabel jacques james
    jane javier jean jennifer jessica john josé joseph juan julia jürgen karen kevin klaus laura
    linda lisa lucía luis manuel margaret maria maría marie mary matthew michael miguel nancy
    nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan steven susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    hernández hoffmann jackson johnson jones lefebvre lópez martin martínez meyer miller moore
    moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson
    wagner weber williams wilson
""".split()
# Words indicating that a capitalised phrase names a place, an organisation or a document.
NON_PERSON_WORDS = """
    airport association avenue bank church city college commons company corporation county
    department foundation hospital inc institute island lake licence license ltd museum national
    park public river road saint san school software states street university
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)


def _matches_pattern(pattern: str) -> Cue:
    return lambda found: found["value"].rlike(rf"\A(?:{pattern})\z")


def _in_gazetteer(words: list[str]) -> Cue:
    gazetteer = " ".join(words)
    return lambda found: arrays_overlap(
        split(lower(found["value"]), r"\P{L}+"), split(lit(gazetteer), " ")
    )


def _preceded_by_keyword(keywords: str) -> Cue:
    filler = r"(?:\W{1,3}(?:is|at|on|me|us|no|number|id)){0,3}"
    return lambda found: found["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords}){filler}\W{{1,5}}\z"
    )


def _preceded_by_pattern(pattern: str) -> Cue:
    return lambda found: found["before"].rlike(rf"(?:{pattern})\z")


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found["value"], "[^0-9]", "")


def _is_card_number(found: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            digit = substring(digits, -position, 1)
            doubled = translate(digit, "0123456789", "0246813579")
            return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        positions = sequence(lit(1), length(digits))
        checksum = aggregate(
            positions, lit(0), lambda acc, position: acc + luhn_term(position)
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(found), passes_luhn)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. Only texts containing one of ``hints`` match ``pattern``.

    A kind with a ``check`` is deterministic: a match is a span if and only if it passes. Other
    kinds are weakly supervised: labelers vote for or against each match, and ``traits`` are
    additional classifier features.
    """

    name: str
    pattern: str
    hints: tuple[str, ...]
    check: Cue | None = None
    votes_for: Mapping[str, Cue] = field(default_factory=dict)
    votes_against: Mapping[str, Cue] = field(default_factory=dict)
    traits: Mapping[str, Cue] = field(default_factory=dict)

    @property
    def cues(self) -> dict[str, Cue]:
        return {**self.votes_for, **self.votes_against, **self.traits}


_DIGIT_HINTS = tuple("0123456789")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

DETERMINISTIC_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda found: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGIT_HINTS,
        _matches_pattern(r"\.".join([_OCTET] * 4)),
    ),
    PiiKind("card", r"[0-9](?:[ -]?+[0-9])++", _DIGIT_HINTS, _is_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("+",),
        lambda found: length(_extract_digits(found)).between(9, 15),
    ),
)

WEAKLY_SUPERVISED_KINDS = (
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}++(?<!Ask|Call|Contact|Dear|Hello|Hi|Dr|Mr|Mrs|Ms)(?: \p{Lu}\p{Ll}++){1,3}",
        (" ",),
        votes_for={
            "given_name": _in_gazetteer(GIVEN_NAMES),
            "surname": _in_gazetteer(SURNAMES),
            "after_title": _preceded_by_keyword(
                "mr|mrs|ms|dr|prof|herr|frau|señor|señora|monsieur|madame"
            ),
            "after_introduction": _preceded_by_keyword(
                "name|named|dear|contact|regards|sincerely|signed"
            ),
        },
        votes_against={"place_or_body": _in_gazetteer(NON_PERSON_WORDS)},
        traits={
            "two_words": _matches_pattern(r"\S+ \S+"),
            "starts_sentence": _preceded_by_pattern(r"\A|\n|[.!?] "),
            "after_article": _preceded_by_pattern(r"(?i)\b(?:the|a|an) "),
        },
    ),
    PiiKind(
        "personal_number",
        r"(?<![\w.+-])\(?[0-9][0-9 ().-]{5,24}[0-9](?!\w)",
        _DIGIT_HINTS,
        votes_for={
            "national_phone": _matches_pattern(
                r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
            ),
            "social_security": _matches_pattern(
                r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
            ),
            "after_phone_word": _preceded_by_keyword(
                "call|phone|telephone|tel|mobile|fax|teléfono|téléphone"
            ),
            "after_identity_word": _preceded_by_keyword(
                "ssn|social security|passport|account|card|born"
            ),
        },
        votes_against={
            "date_or_years": _matches_pattern(
                r"(?:19|20)[0-9]{2}(?:(?:-[0-9]{2}){2}| ?- ?[0-9]{4})"
            ),
            "decimal": _matches_pattern(r"[0-9]+\.[0-9]+"),
            "after_product_word": _preceded_by_keyword(
                "isbn|issn|doi|version|order|invoice|item|part|model"
            ),
        },
        traits={
            "only_digits": _matches_pattern("[0-9]+"),
            "leading_zero": _matches_pattern(r"\(?0.*"),
        },
    ),
    PiiKind(
        "secret",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]++",
        _DIGIT_HINTS,
        votes_for={
            "key_prefix": _matches_pattern(f"(?:{'|'.join(KEY_PREFIXES)}).*"),
            "bank_account": _matches_pattern(
                "[A-Z]{2}[0-9]{2}[A-Z0-9]{4}[0-9]{7}[A-Z0-9]{5,16}"
            ),
            "after_secret_word": _preceded_by_keyword(
                "token|secret|password|passwd|key|apikey|bearer|iban"
            ),
        },
        votes_against={
            "uuid": _matches_pattern(
                r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
            ),
            "after_digest_word": _preceded_by_keyword(
                "commit|revision|checksum|digest|md5|sha1|sha256"
            ),
        },
        traits={
            "hexadecimal": _matches_pattern(r"\p{XDigit}+"),
            "quoted": _preceded_by_pattern("[\"']"),
            "assigned": _preceded_by_pattern("[=:] ?[\"']?"),
            "in_path": _preceded_by_pattern("/"),
        },
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++){1,4}",
        ("at]", "at)"),
        votes_for={
            "common_domain": _matches_pattern(
                r".*\W(?:com|org|net|edu|gov|de|es|fr|uk)"
            ),
            "mail_provider": _in_gazetteer(MAIL_PROVIDERS),
            "after_mail_word": _preceded_by_keyword(
                "mail|email|contact|write to|reach"
            ),
        },
        traits={"spelled_dot": _matches_pattern(r".*\Wdot\W.*")},
    ),
)
