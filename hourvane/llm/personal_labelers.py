"""Candidate span patterns for personal data, and three noisy labelers that vote on the matches.

A vote is 1 for personal, -1 for not personal and 0 to abstain.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from hourvane.functions.columns import let
from hourvane.llm.spans import SpanPattern

CONTEXT_CHARS = 40

# Gazetteers: common given names and surnames in English, French, German and Spanish, words that
# indicate an organisation or place name, street types, and shared (role-based) mailboxes.
_GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan
    Julia Jürgen Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary Michael Miguel
    Monika Nathalie Nicolas Patricia Paul Peter Petra Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
_SURNAMES = """
    Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hoffmann Johnson
    Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez
    Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
"""
_NON_PERSON_WORDS = """
    Airport Bank Church City College Company County Foundation Hospital Hotel Inc Institute Lake Ltd
    Mount Museum New Park River Saint San Santa School The United University
"""
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_SHARED_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support"
)

# Prefixes of the major card issuers, toll-free numbers and non-public IP addresses.
_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6011|62|65)"
_TOLL_FREE = r"^(?:\+1\W*)?\(?8(?:00|33|44|55|66|77|88)"
_RESERVED_ADDRESSES = r"(?i)^(?:(?:0|10|127|192\.168|255)\.|fe80:)"

# Cue words that precede each kind of personal data, and cues for non-personal numbers or names.
_CUES = {
    "email": "contact correo courriel e-mail email mail reach write",
    "ip": "client ip login visitor",
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security ssn taxpayer",
    "name": "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
    "address": "address deliver home lives resides ship",
}
_NEGATIVE_CUES = (
    "build invoice isbn model order part product serial sku ticket tracking version"
)


def _build_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column, min_digits: int) -> Column:
    """Check that the match has `min_digits` to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(min_digits, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


def _has_valid_octets(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

SPAN_PATTERNS = (
    SpanPattern("email", rf"{_MAILBOX}@{_HOST}(?:\.{_HOST})++", strict=True, clues="@"),
    SpanPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        strict=True,
    ),
    SpanPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda match: _is_card_number(match, 16),
        strict=True,
    ),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(8, 15),
        strict=True,
        clues="+",
    ),
    SpanPattern(
        "email",
        rf"{_MAILBOX} ?[\[(]at[\])] ?{_HOST}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST})++",
        clues=["at]", "at)"],
    ),
    SpanPattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}(?![\w:])", clues=":"
    ),
    SpanPattern(
        "phone",
        r"[(0-9](?<![\w.+-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
    ),
    SpanPattern(
        "ssn", r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])", clues="-"
    ),
    SpanPattern(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_build_word_pattern(_CUES['name'].title())})"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}+(?!\p{{L}})",
    ),
    SpanPattern(
        "address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{2,4}}+(?!\p{{L}})",
    ),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in SPAN_PATTERNS))
BASE_KINDS = tuple(pattern.kind for pattern in SPAN_PATTERNS if pattern.strict)


def regex_vote() -> Column:
    """Vote using only the span's format: its check digit, number ranges and punctuation."""
    match, is_valid = col("match"), col("valid")
    is_card = _is_card_number(match, 13)
    is_unissued_ssn = match.rlike(r"^(?:000|666|9)|-00-|0000$")
    return _vote_by_kind(
        email=_vote(is_valid),
        ip=_vote(is_valid, ~is_valid),
        card=_vote(is_card & (is_valid | match.rlike("[ -]")), ~is_card),
        phone=_vote(match.rlike(r"^(?:\+|\([0-9]+\))"), ~is_valid),
        ssn=_vote(is_valid, is_unissued_ssn),
        name=_vote(match.contains(". "), match.rlike(r"^(\p{L}+) \1(?: |$)")),
        address=_vote(col("after").rlike(r"^\.?,[\p{L} ,]+ [0-9]{5}(?![0-9])")),
    )


def gazetteer_vote() -> Column:
    """Vote using lists of known names, street types, domains and number ranges."""
    match = col("match")
    is_known_name = match.rlike(
        f"^{_build_word_pattern(_GIVEN_NAMES)}|{_build_word_pattern(_SURNAMES)}$"
    )
    return _vote_by_kind(
        email=_vote(
            match.rlike(r"(?i)\W(?:com|edu|gov|net|org|[a-z]{2})$"),
            match.rlike(f"(?i)^{_build_word_pattern(_SHARED_MAILBOXES)}"),
        ),
        ip=_vote(against=match.rlike(_RESERVED_ADDRESSES)),
        card=_vote(match.rlike(_CARD_ISSUERS)),
        phone=_vote(against=match.rlike(_TOLL_FREE)),
        name=_vote(
            is_known_name,
            match.rlike(_build_word_pattern(_NON_PERSON_WORDS + _STREET_TYPES)),
        ),
        address=_vote(match.rlike(_build_word_pattern(_STREET_TYPES))),
    )


def context_vote() -> Column:
    """Vote using cues in the three words that precede the span on the same line."""

    def is_preceded_by(words: str) -> Column:
        gap_pattern = r"[^\p{L}\n]*+(?:\p{L}++[^\p{L}\n]*+){0,2}\z"
        return col("before").rlike(f"(?iu){_build_word_pattern(words)}{gap_pattern}")

    against = is_preceded_by(_NEGATIVE_CUES)
    return _vote_by_kind(
        **{kind: _vote(is_preceded_by(cues), against) for kind, cues in _CUES.items()}
    )


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(against), -1).when(lit(in_favour), 1).otherwise(0)


def _vote_by_kind(**votes: Column) -> Column:
    cases = (when(col("kind") == kind, vote) for kind, vote in votes.items())
    return coalesce(*cases, lit(0))
