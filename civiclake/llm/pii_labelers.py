"""Labelling functions for weak supervision. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import ipaddress
import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from civiclake.llm.pii_spans import Candidate, extract_digits, is_card_number

# Common formats for each PII kind.
_FORMATS = {
    "email": r"[\w.%+-]+(@| ?[\[(]at[\])] ?)\w.*[^\W\d]{2}",
    "ip": r"\d+(\.\d+){3}|.*::.*|(\w+:){7}\w+",
    "card": r"\d{4}([ .-]\d{4,6}){2,3}",
    "phone": r"\+.*|\(\d+\).*|\d{3}([.-])\d{3}\1\d{4}",
    "national_id": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "iban": r"[A-Z]{2}\d\d( ?\w){11,30}",
    "secret": r"(?=.*[a-z]\d)(?=.*[A-Z]\d)\w{32,}",
}

# Gazetteers of known prefixes and suffixes for each PII kind.
_PREFIXES = {
    "card": r"4|5[1-5]|3[47]|6011",
    "phone": r"\+(1|33|34|39|44|49|52|55|61|81|86|91)",
    "iban": r"AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE",
    "secret": r"AKIA|AIza|gh[opsu]_|glpat-|[sr]k_(live|test)_|sk-|xox[abp]-",
    "name": r"(Ahmed|Alice|Anna|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma"
    r"|Fatima|Hans|James|Jane|Jean|Jennifer|John|Jose|José|Juan|Julia|Klaus|Laura|Linda|Luis|Maria"
    r"|María|Marie|Mary|Michael|Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert"
    r"|Sarah|Sophie|Susan|Thomas|Wei|William)\b",
}
_SUFFIXES = {
    "email": r"\b(com|de|edu|es|fr|gov|io|net|org|uk)",
    "address": r" (Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|Street|Way)",
    "name": r"\b(Anderson|Bernard|Brown|Chen|Davis|Doe|Dubois|Fischer|Garcia|García|Johnson|Jones"
    r"|Khan|Kim|Lopez|López|Martin|Martinez|Miller|Müller|Nguyen|Patel|Rodriguez|Rossi|Schmidt"
    r"|Schneider|Silva|Singh|Smith|Taylor|Wang|Weber|Williams|Wilson)",
}
# Words indicating that a capitalised phrase is an organisation, a location or the title of a work.
_NON_PERSON_PATTERN = (
    r"\b(Airport|Association|Bank|City|College|Company|Corporation|County|Department|Foundation"
    r"|General|Hospital|Inc|Institute|Lake|License|Ltd|Museum|National|New|Park|Public|River|School"
    r"|Software|States|Street|The|United|University|Version)\b"
)

# Context keywords that precede each PII kind, in English, French, German and Spanish.
_CUES = {
    "email": r"e-?mail|contact|write to|reach|courriel|correo",
    "ip": r"ip|ipv[46]|host|client|server|logged in from",
    "card": r"card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": r"call|phone|tel|telephone|mobile|cell|fax|téléphone|telefon|teléfono",
    "national_id": r"ssn|social security|tax id|national id",
    "iban": r"iban|account|transfer|compte|konto|cuenta",
    "secret": r"token|key|apikey|secret|password|passwd|bearer|passwort|contraseña",
    "birth_date": r"born|birth|birthday|dob|née? le|geboren|nacid[oa]",
    "address": r"address|lives? at|living at|ship to|adresse|anschrift|dirección",
}
_NAME_CUES = r"\b(mrs?|ms|dr|prof|herr|frau|mme|sra?|dear|name is|name:|signed by)\.? $"
# Keywords that precede a non-PII identifier, and units that follow a numeric quantity.
_TECHNICAL_CUES = (
    r"build|checksum|commit|digest|invoice|isbn|md5|order|release|sha\d*|sku|version"
)
_UNITS = r" ?(€|(bytes|dollars|eur|euros|kg|km|people|usd|views)\b)"


class Labeler(NamedTuple):
    """A named labelling function and its prior accuracy."""

    name: str
    prior: float
    vote: Callable[[Candidate], int]


def _make_regex_voter(
    patterns: Mapping[str, str], template: str
) -> Callable[[Candidate], int]:
    def vote(candidate: Candidate) -> int:
        pattern = patterns.get(candidate.kind)
        return int(
            bool(pattern and re.search(template.format(pattern), candidate.value))
        )

    return vote


def _vote_check_digits(candidate: Candidate) -> int:
    validator = {"card": is_card_number, "iban": _is_iban, "ip": _is_ip}.get(
        candidate.kind
    )
    return 0 if validator is None else 1 if validator(candidate.value) else -1


def _vote_placeholder(candidate: Candidate) -> int:
    digits = extract_digits(candidate.value)
    return -(len(digits) >= 8 and (len(set(digits)) == 1 or digits in "01234567890"))


def _vote_non_person_name(candidate: Candidate) -> int:
    return -(
        candidate.kind == "name"
        and bool(re.search(_NON_PERSON_PATTERN, candidate.value))
    )


def _vote_preceding_cue(candidate: Candidate) -> int:
    if candidate.kind == "name":
        return int(bool(re.search(_NAME_CUES, candidate.before)))
    return int(_follows_cue(candidate, _CUES[candidate.kind], within_words=3))


def _vote_secret_assignment(candidate: Candidate) -> int:
    is_quoted = re.search(r"[=:] ?[\"']$", candidate.before) and re.match(
        "[\"']", candidate.after
    )
    return int(candidate.kind == "secret" and bool(is_quoted))


def _vote_non_pii_context(candidate: Candidate) -> int:
    is_technical = _follows_cue(candidate, _TECHNICAL_CUES, within_words=1)
    return -(is_technical or bool(re.match(_UNITS, candidate.after)))


def _follows_cue(candidate: Candidate, cues: str, within_words: int) -> bool:
    pattern = rf"(?<![^\W_])({cues})(\W+\w+){{0,{within_words}}}\W+$"
    return bool(re.search(pattern, candidate.before))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


LABELERS = (
    Labeler("regex_format", 0.8, _make_regex_voter(_FORMATS, "^(?:{})$")),
    Labeler("regex_check_digits", 0.98, _vote_check_digits),
    Labeler("regex_placeholder", 0.9, _vote_placeholder),
    Labeler("gazetteer_opening", 0.7, _make_regex_voter(_PREFIXES, "^(?:{})")),
    Labeler("gazetteer_ending", 0.75, _make_regex_voter(_SUFFIXES, "(?:{})$")),
    Labeler("gazetteer_impersonal", 0.95, _vote_non_person_name),
    Labeler("context_announced", 0.85, _vote_preceding_cue),
    Labeler("context_assigned", 0.7, _vote_secret_assignment),
    Labeler("context_harmless", 0.9, _vote_non_pii_context),
)
