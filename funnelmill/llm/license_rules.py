"""Sentence patterns and sequence rules that the licence scanner uses to detect common public licences."""

# Case-insensitive keywords that mark a sentence as legal text even if it matches no known pattern.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "warrant",
    "permission",
    "redistribut",
    "liable",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "acknowledgement",
    "vorbehalten",
    "droits",
    "derechos",
)

# Line prefixes that start a new sentence even if the previous line has no terminal punctuation.
OPENING_WORDS = (
    "Copyright",
    "All rights",
    "All Rights",
    "Licensed",
    "License:",
    "Licence:",
    "license:",
    "Released",
    "Permission",
    "SPDX",
    "This ",
)

# Maps spelling variants in lower-case text to the canonical forms used by the sentence patterns.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    "©": " copyright ",
    r"(?<=gpl)v? ?(?=\d)": " ",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(?: 0)?").replace(".", " ") + r"(?! \d\b)"


def _creative_commons_patterns(*variants: str) -> dict[str, str]:
    patterns = {}
    for variant in variants:
        prefix = f"cc {variant.lower().replace('-', ' ')}(?: licenses?)?+"
        patterns |= {
            f"CC-{variant}-{version}": f"{prefix} {_version_pattern(version)}"
            for version in _CC_VERSIONS
        }
        patterns[f"CC-{variant}"] = rf"{prefix}(?! (?:nc|sa|nd|\d)\b)"
    return patterns


def _gnu_patterns() -> dict[str, str]:
    or_later = " (?:of the license )?or (?:at your option )?(?:any )?later"
    patterns = {}
    for family, versions in _GNU_VERSIONS.items():
        prefix = f"{family.lower()}(?: licenses?)?+(?: as published by the free software foundation)?+(?: either)?+"
        for version in versions:
            patterns[f"{family}-{version}-or-later"] = (
                f"{prefix} {_version_pattern(version)}{or_later}"
            )
            patterns[f"{family}-{version}-only"] = (
                f"{prefix} {_version_pattern(version)}(?!{or_later})"
            )
        patterns[family] = rf"{prefix}(?! \d\b)"
    return patterns


# SPDX identifiers and the patterns that match them in normalised sentences, by category, most restrictive first.
# A licence mentioned without a version is identified by its family.
_LICENSE_PATTERNS_BY_CATEGORY = {
    "restricted": _creative_commons_patterns("BY-NC", "BY-NC-SA", "BY-NC-ND", "BY-ND"),
    "copyleft": _gnu_patterns()
    | _creative_commons_patterns("BY-SA")
    | {"MPL-2.0": "(?:mozilla public license|mpl) 2(?: 0)?"},
    "permissive": {
        "MIT": "mit",
        "ISC": "isc",
        "Apache-2.0": "apache (?:software )?(?:license )?2(?: 0)?",
        "BSD-4-Clause": "bsd 4 clause|4 clause bsd",
        "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new) bsd",
        "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
        **_creative_commons_patterns("BY"),
    },
    "public_domain": {"CC0-1.0": "cc0", "Unlicense": "unlicense"},
}

_GRANT_VERB_PATTERN = "(?:licensed|released|distributed|published|available|modify it|file to you) under|subject to"
# A notice is a sentence in which one of these phrases is directly followed by a licence name.
GRANT_PATTERN = f"(?:spdx license identifier|^license|{_GRANT_VERB_PATTERN}) (?:the terms of )?(?:either (?:of )?|both )?(?:the |an? )?"
# A notice gets one of these sentence ids for each licence named after the grant phrase.
NOTICE_PATTERNS = {
    f"notice:{name}": pattern
    for patterns in _LICENSE_PATTERNS_BY_CATEGORY.values()
    for name, pattern in patterns.items()
}
# "mit" is also a German word, so match it only as the first licence listed or next to an English word.
LISTED_NOTICE_PATTERNS = NOTICE_PATTERNS | {
    "notice:MIT": "(?:^|and |or |the )mit|mit (?:licenses?|and|or)"
}

# Licence identifiers by category, most restrictive first.
LICENSES_BY_CATEGORY = {"proprietary": ("All-Rights-Reserved",)} | {
    category: tuple(patterns)
    for category, patterns in _LICENSE_PATTERNS_BY_CATEGORY.items()
}
LICENSES_BY_CATEGORY["public_domain"] += ("Public-Domain",)

_DEDICATION_PATTERN = "(?:released|placed|dedicated) (?:in|into|to) the public domain"
# Maps sentence ids to patterns searched for in normalised sentences. The first match determines the id.
SENTENCE_PATTERNS = {
    "denial": "(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|published|available) under",
    "no_dedication": f"(?:not|never) (?:be |been )?{_DEDICATION_PATTERN}",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed on an as is basis without warranties or conditions of any kind",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "see the [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
}
# These are tried last because they can also appear within a notice.
AUXILIARY_PATTERNS = {
    "dedication": _DEDICATION_PATTERN,
    "as_is": "software is provided (?:by .{1,200} )?as is",
    "no_liability": "in no event shall .{1,200} be liable",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "copyright": r"copyright +(?:c )?\d{4}",
}
# Prefilter covering all notices and known sentences that may lack a legal keyword. Also matches some ordinary prose.
KEY_PHRASES_PATTERN = f"{_GRANT_VERB_PATTERN}|public domain|software is provided|advertising materials|endorse or promote"

# Each rule pairs a licence with its consecutive sentence ids; "?" marks an optional id. Rules apply in order, so
# full licence texts take precedence over notices, and "all rights reserved" counts only if no grant follows it.
_COPYRIGHT_RULE_PREFIX = "rights_reserved? copyright?"
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        f"{_COPYRIGHT_RULE_PREFIX} bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is",
    ),
    (
        "BSD-3-Clause",
        f"{_COPYRIGHT_RULE_PREFIX} bsd_grant bsd_source bsd_binary bsd_endorsement as_is",
    ),
    ("BSD-2-Clause", f"{_COPYRIGHT_RULE_PREFIX} bsd_grant bsd_source bsd_binary as_is"),
    ("MIT", f"{_COPYRIGHT_RULE_PREFIX} mit_grant mit_condition as_is?"),
    ("ISC", f"{_COPYRIGHT_RULE_PREFIX} isc_grant as_is"),
    ("Unlicense", "unlicense_grant"),
    *(
        (notice.removeprefix("notice:"), f"{_COPYRIGHT_RULE_PREFIX} {notice}")
        for notice in NOTICE_PATTERNS
    ),
    ("Public-Domain", "dedication"),
    ("All-Rights-Reserved", "rights_reserved"),
)
