"""License detection rules, in priority order.

Patterns are matched against normalized text: lowercase words separated by single spaces. For example, "GPL-2.0+"
becomes "gpl 2 0", and a URL is split into its components. Labels are lowercase SPDX identifiers where available; a
label without a version stands for any version.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A whole-word Java regex. Every match must contain at least one of the ``keywords`` as a word.

    A rule without a ``label`` matches text that grants no license, and only suppresses other matches within its span.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _make_rules(
    confidence: float, *specs: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in specs
    )


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a regex for a version's common formats, e.g. "version 2.0", "v2" or "2.0", but not the "2" in "2.1"."""
    return f"(?:version |ver |v ?)?{major}" + (
        f" {minor}" if minor else "(?: 0|(?! [1-9] ))"
    )


_LICENSE_PATTERN = "licen[cs]e"
_LICENSE_KEYWORDS = "license licence"
_GPL = f"(?:gnu )?general public {_LICENSE_PATTERN}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE_PATTERN}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE_PATTERN}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE_PATTERN}"
_BY_FSF = "as published by the free software foundation (?:inc )?(?:either )?"
_OR_LATER = f"(?: of the {_LICENSE_PATTERN})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org licenses"
_WELL_KNOWN = f"(?:{_LGPL}|{_AGPL}|{_GPL}|(?:gnu )?[al]?gpl|(?:mit|apache|bsd|mozilla public) {_LICENSE_PATTERN})"
_MENTION = f"(?:the )?{_WELL_KNOWN}(?: (?:version |v ?)?[0-9](?: [0-9])?)?"

# Phrases that mention a license without granting it.
DISCLAIMER_RULES = _make_rules(
    0.0,
    (
        None,
        f"{_LICENSE_KEYWORDS} gpl lgpl agpl",
        f"(?:not|never|no longer) [a-z]+ed (?:under|by) {_MENTION}",
    ),
    (None, "compatible incompatible", f"(?:in)?compatible with {_MENTION}"),
    (None, "compatible incompatible", "(?:gnu )?[al]?gpl (?:in)?compatible"),
    (None, "unlike", f"unlike {_MENTION}"),
    (
        None,
        "domain",
        "(?:not|never|no longer) (?:yet )?(?:in|part of) the public domain",
    ),
    (
        None,
        "received",
        f"you should have received a copy of the (?:{_LGPL}|{_AGPL}|{_GPL})",
    ),
)

# Clauses from license texts and their required notices.
CLAUSE_RULES = _make_rules(
    1.0,
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} {_BY_FSF}{_version_pattern(3)}"),
    (
        "lgpl-3.0-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("lgpl-3.0", "foundation", f"{_LGPL} {_BY_FSF}{_version_pattern(3)}"),
    (
        "lgpl-2.1-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF}{_version_pattern(2, 1)}{_OR_LATER}",
    ),
    ("lgpl-2.1", "foundation", f"{_LGPL} {_BY_FSF}{_version_pattern(2, 1)}"),
    (
        "lgpl-2.0-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF}{_version_pattern(2)}{_OR_LATER}",
    ),
    ("lgpl-2.0", "foundation", f"{_LGPL} {_BY_FSF}{_version_pattern(2)}"),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("gpl-3.0", "foundation", f"{_GPL} {_BY_FSF}{_version_pattern(3)}"),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF}{_version_pattern(2)}{_OR_LATER}",
    ),
    ("gpl-2.0", "foundation", f"{_GPL} {_BY_FSF}{_version_pattern(2)}"),
    (
        "gpl-1.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF}{_version_pattern(1)}{_OR_LATER}",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"{_GPL} is a free copyleft {_LICENSE_PATTERN} for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        "affero",
        f"{_AGPL} is a free copyleft {_LICENSE_PATTERN} for software and other kinds of works",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "classpath-exception-2.0",
        "modules",
        "permission to link this library with independent modules to produce an",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_LICENSE_PATTERN} {_version_pattern(2)} the [^ ]+ you may not use this file except in compliance",
    ),
    (
        "apache-2.0",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE_PATTERN}",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "unicode",
        "unicode",
        "permission is hereby granted free of charge to any person obtaining a copy of the unicode",
    ),
    (
        "ncsa",
        "hereby",
        "permission is hereby granted free of charge (?:[^ ]+ ){1,20}to deal with the software",
    ),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "hereby",
        "this software for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted provided that",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {_LICENSE_PATTERN}s to any party s patent rights are granted by this",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "redistribution and use in source and binary forms (?:[^ ]+ ){1,140}?to endorse or",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:[^ ]+ ){1,24}?may be used to endorse or promote products",
    ),
    (
        "bsd-2-clause",
        "materials",
        "other materials provided with the distribution this software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"source code form is subject to the terms of the mozilla public {_LICENSE_PATTERN} {_version_pattern(2)}",
    ),
    (
        "mpl-2.0-no-copyleft-exception",
        "secondary",
        f"this source code form is incompatible with secondary {_LICENSE_PATTERN}s",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "blessing",
        "disclaims",
        "the author disclaims copyright to this source code in place of a legal notice",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice and this notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: [a-z]+){0,3}? itself",
    ),
    (
        "ruby",
        "ruby",
        f"under the same (?:terms|{_LICENSE_PATTERN}) as ruby(?: itself)?",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained with the works",
    ),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE_PATTERN} does not grant to you the right to sell the software",
    ),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE_PATTERN}(?! v3 0 )",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this [a-z]+(?: via any medium)? is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
)

# URLs where licenses are published.
URL_RULES = _make_rules(
    0.95,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    (
        "mit",
        "opensource choosealicense",
        "(?:opensource org|choosealicense com) licenses? mit",
    ),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "ofl openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php-3.01", "php", "php net license 3 01"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
)

# The terms of each Creative Commons license, as (abbreviation, full-name pattern) pairs.
_CC_TERMS = (
    ("by nc nd", f" (?:{_NC} {_ND}|{_ND} {_NC})"),
    ("by nc sa", f" {_NC} {_SA}"),
    ("by nc", f" {_NC}"),
    ("by nd", f" {_ND}"),
    ("by sa", f" {_SA}"),
    ("by", ""),
)
_CC_VERSIONS = ((4, 0), (3, 0), (2, 5), (2, 0), (1, 0))

CREATIVE_COMMONS_RULES = tuple(
    Rule(
        f"cc-{short.replace(' ', '-')}{suffix}",
        ("cc", "commons", "creativecommons"),
        f"(?:(?:cc|creative commons|{_CC_SITE}) {short}|{_CC}{full}){version}",
        0.9 if version else 0.8,
    )
    for short, full in _CC_TERMS
    for suffix, version in [
        *(
            (
                f"-{major}.{minor}",
                f"(?: {_LICENSE_PATTERN})? {_version_pattern(major, minor)}",
            )
            for major, minor in _CC_VERSIONS
        ),
        ("", ""),
    ]
)

# License names and identifiers with an explicit version.
VERSIONED_NAME_RULES = _make_rules(
    0.9,
    (
        "agpl-3.0-or-later",
        "affero agpl agplv3",
        f"(?:(?:{_AGPL}|(?:gnu )?agpl) {_version_pattern(3)}|agplv3){_OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero agpl agplv3 agpl3",
        f"(?:{_AGPL}|(?:gnu )?agpl) {_version_pattern(3)}|agplv?3",
    ),
    ("agpl-1.0", "affero agpl", f"(?:{_AGPL}|agpl) {_version_pattern(1)}"),
    (
        "lgpl-3.0-or-later",
        "lesser library lgpl lgplv3",
        f"(?:(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(3)}|lgplv3){_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser library lgpl lgplv3 lgpl3",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(3)}|lgplv?3",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library lgpl",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(2, 1)}{_OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "lesser library lgpl lgplv2",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(2, 1)}|lgplv2 1",
    ),
    (
        "lgpl-2.0-or-later",
        "lesser library lgpl",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(2)}{_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "lesser library lgpl lgplv2",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern(2)}|lgplv2",
    ),
    (
        "gpl-3.0-or-later",
        f"{_LICENSE_KEYWORDS} gpl gplv3",
        f"(?:(?:{_GPL}|(?:gnu )?gpl) {_version_pattern(3)}|gplv3){_OR_LATER}",
    ),
    (
        "gpl-3.0",
        f"{_LICENSE_KEYWORDS} gpl gplv3 gpl3",
        f"(?:{_GPL}|(?:gnu )?gpl) {_version_pattern(3)}|version 3 of the {_GPL}|gplv?3",
    ),
    (
        "gpl-2.0-or-later",
        f"{_LICENSE_KEYWORDS} gpl gplv2",
        f"(?:(?:{_GPL}|(?:gnu )?gpl) {_version_pattern(2)}|gplv2){_OR_LATER}",
    ),
    (
        "gpl-2.0",
        f"{_LICENSE_KEYWORDS} gpl gplv2 gpl2",
        f"(?:{_GPL}|(?:gnu )?gpl) {_version_pattern(2)}|version 2 of the {_GPL}|gplv?2",
    ),
    (
        "gpl-1.0",
        f"{_LICENSE_KEYWORDS} gpl gplv1",
        f"(?:{_GPL}|(?:gnu )?gpl) {_version_pattern(1)}|gplv1",
    ),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_version_pattern(1, 3)}"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_version_pattern(1, 2)}"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_version_pattern(1, 1)}"),
    (
        "apache-2.0",
        "apache asl",
        f"apache (?:software )?{_LICENSE_PATTERN} {_version_pattern(2)}|(?:apache|asl) {_version_pattern(2)} {_LICENSE_PATTERN}d?",
    ),
    (
        "apache-2.0",
        "apache",
        f"(?<=identifier |{_LICENSE_PATTERN} |under |under the | or | and )apache 2 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{_LICENSE_PATTERN} {_version_pattern(1, 1)}|(?<=identifier )apache 1 1",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{_LICENSE_PATTERN} {_version_pattern(1)}|(?<=identifier )apache 1 0",
    ),
    (
        "mpl-2.0",
        "mozilla mpl mplv2",
        f"(?:mozilla public {_LICENSE_PATTERN}|mpl) {_version_pattern(2)}|mplv2",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_PATTERN}|mpl) {_version_pattern(1, 1)}",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_PATTERN}|mpl) {_version_pattern(1)}",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"eclipse public {_LICENSE_PATTERN} {_version_pattern(2)}|epl 2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"eclipse public {_LICENSE_PATTERN} {_version_pattern(1)}|epl 1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE_PATTERN}|cddl) {_version_pattern(1, 1)}",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE_PATTERN}|cddl) {_version_pattern(1)}",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE_PATTERN}|eupl) {_version_pattern(1, 2)}",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE_PATTERN}|eupl) {_version_pattern(1, 1)}",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"artistic {_LICENSE_PATTERN} {_version_pattern(2)}|artistic 2 0",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic {_LICENSE_PATTERN} {_version_pattern(1)}|artistic 1 0",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"academic free {_LICENSE_PATTERN} {_version_pattern(3)}|afl 3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"academic free {_LICENSE_PATTERN} {_version_pattern(2, 1)}|afl 2 1",
    ),
    (
        "osl-3.0",
        f"{_LICENSE_KEYWORDS} osl",
        f"open software {_LICENSE_PATTERN} {_version_pattern(3)}|osl 3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"educational community {_LICENSE_PATTERN} {_version_pattern(2)}|ecl 2 0",
    ),
    (
        "cecill-2.1",
        "cecill",
        f"cecill (?:free software )?(?:{_LICENSE_PATTERN} )?(?:agreement )?{_version_pattern(2, 1)}",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {_LICENSE_PATTERN}|lppl) (?:either )?{_version_pattern(1, 3)}c",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE_PATTERN}|ofl) {_version_pattern(1, 1)}",
    ),
    (
        "zpl-2.1",
        "zope zpl",
        f"(?:zope public {_LICENSE_PATTERN}(?: zpl)?|zpl) {_version_pattern(2, 1)}",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE_PATTERN}|apsl) {_version_pattern(2)}",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE_PATTERN} (?:version |v)?3 01|version 3 01 of the php {_LICENSE_PATTERN}",
    ),
    (
        "python-2.0",
        "python psf",
        f"(?:python software foundation|psf) {_LICENSE_PATTERN} {_version_pattern(2)}|(?<=identifier )python 2 0",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan(?: ?psl| permissive software {_LICENSE_PATTERN}) {_version_pattern(2)}",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE_PATTERN}|busl) {_version_pattern(1, 1)}",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {_LICENSE_PATTERN} {_version_pattern(2)}|elv2",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE_PATTERN}|ogl uk) {_version_pattern(3)}",
    ),
    (
        "etalab-2.0",
        "ouverte etalab",
        f"(?:licence ouverte(?: open licence)?|etalab) {_version_pattern(2)}",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland (?:– )?namensnennung(?: –)?|dl de by) {_version_pattern(2)}",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland (?:– )?zero(?: –)?|dl de zero) {_version_pattern(2)}",
    ),
    (
        "cdla-permissive-2.0",
        "permissive",
        f"(?:community data {_LICENSE_PATTERN} agreement|cdla) permissive {_version_pattern(2)}",
    ),
    (
        "cdla-permissive-1.0",
        "permissive",
        f"(?:community data {_LICENSE_PATTERN} agreement|cdla) permissive {_version_pattern(1)}",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:community data {_LICENSE_PATTERN} agreement|cdla) sharing {_version_pattern(1)}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE_PATTERN})?|original bsd {_LICENSE_PATTERN}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE_PATTERN}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE_PATTERN})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd(?: {_LICENSE_PATTERN})?"),
    (
        "bsd-2-clause-patent",
        "bsd",
        f"bsd 2 clause (?:plus )?patent|bsd patent {_LICENSE_PATTERN}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE_PATTERN})?",
    ),
    (
        "0bsd",
        "0bsd bsd",
        f"0bsd|(?:bsd zero clause|zero clause bsd)(?: {_LICENSE_PATTERN})?",
    ),
    (
        "mit-0",
        "attribution identifier",
        "mit no attribution|spdx license identifier mit 0",
    ),
    ("mit", "identifier", "spdx license identifier mit"),
    ("isc", "identifier", "spdx license identifier isc"),
    ("zlib", "identifier", "spdx license identifier zlib"),
)

# Exact matches for the standard spellings of the three best-known license names.
BASE_RULES = _make_rules(
    0.7,
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "license", "general public license"),
)

# Names of licenses that have only one version, or whose version is unspecified.
NAME_RULES = _make_rules(
    0.7,
    (
        "mit",
        "licence licensed licenced expat",
        f"mit (?:licence|{_LICENSE_PATTERN}d)|expat {_LICENSE_PATTERN}",
    ),
    (
        "mit",
        _LICENSE_KEYWORDS,
        f"mit style {_LICENSE_PATTERN}|{_LICENSE_PATTERN} mit(?! {_LICENSE_PATTERN})",
    ),
    ("mit", "lizenz licencia licenza licença", "der mit lizenz|licen(?:cia|za|ça) mit"),
    (
        "apache",
        "apache",
        f"apache (?:licence|lizenz|software {_LICENSE_PATTERN})|licen(?:ce|cia|za|ça) apache",
    ),
    ("agpl", "affero", f"{_AGPL}|(?:gnu )?affero gpl"),
    ("lgpl", "lesser library", f"{_LGPL}|(?:gnu )?lesser gpl"),
    (
        "gpl",
        f"gnu {_LICENSE_KEYWORDS}",
        f"{_GPL}|gnu gpl|gnu public {_LICENSE_PATTERN}",
    ),
    (
        "gpl",
        "générale pública",
        "licence publique générale(?: gnu)?|licencia pública general(?: de gnu)?",
    ),
    ("gfdl", "documentation fdl", f"{_GFDL}|gnu fdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE_PATTERN}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE_PATTERN}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE_PATTERN}"),
    ("isc", "isc", f"isc {_LICENSE_PATTERN}d?|{_LICENSE_PATTERN} isc"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE_PATTERN}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE_PATTERN}"),
    ("libpng", "libpng", f"libpng {_LICENSE_PATTERN}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_PATTERN}"),
    ("npl", "netscape", f"netscape public {_LICENSE_PATTERN}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_PATTERN}"),
    ("cpl-1.0", _LICENSE_KEYWORDS, f"common public {_LICENSE_PATTERN}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE_PATTERN}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE_PATTERN}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE_PATTERN}"),
    ("spl-1.0", _LICENSE_KEYWORDS, f"sun public {_LICENSE_PATTERN}"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE_PATTERN}"),
    ("eupl", "european", f"european union public {_LICENSE_PATTERN}"),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE_PATTERN}(?= or | and | version )|(?<=under the |perl )artistic {_LICENSE_PATTERN}",
    ),
    ("clartistic", "clarified", f"clarified artistic {_LICENSE_PATTERN}"),
    ("afl", "academic", f"academic free {_LICENSE_PATTERN}"),
    ("osl", _LICENSE_KEYWORDS, f"open software {_LICENSE_PATTERN}"),
    ("ecl", "educational", f"educational community {_LICENSE_PATTERN}"),
    (
        "bsl-1.0",
        "boost",
        f"boost software {_LICENSE_PATTERN}(?: {_version_pattern(1)})?",
    ),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE_PATTERN}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE_PATTERN}"),
    (
        "ncsa",
        "ncsa",
        f"(?:university of illinois )?ncsa open source {_LICENSE_PATTERN}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_PATTERN}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE_PATTERN}"),
    ("oldap", "openldap", f"openldap public {_LICENSE_PATTERN}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE_PATTERN}"),
    ("php", "php", f"php {_LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby {_LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {_LICENSE_PATTERN}"),
    ("curl", "curl", f"curl {_LICENSE_PATTERN}"),
    ("icu", "icu", f"icu {_LICENSE_PATTERN}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE_PATTERN}",
    ),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE_PATTERN}"),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{_LICENSE_PATTERN}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE_PATTERN}"),
    ("qpl-1.0", _LICENSE_KEYWORDS, f"q public {_LICENSE_PATTERN}"),
    ("zpl", "zope", f"zope public {_LICENSE_PATTERN}"),
    ("apsl", "apple", f"apple public source {_LICENSE_PATTERN}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE_PATTERN}"),
    ("lpl", "lucent", f"lucent public {_LICENSE_PATTERN}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE_PATTERN}"),
    ("rpsl-1.0", "realnetworks", f"realnetworks public source {_LICENSE_PATTERN}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE_PATTERN}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE_PATTERN}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE_PATTERN}"),
    ("lppl", "latex", f"latex project public {_LICENSE_PATTERN}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE_PATTERN}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE_PATTERN}"),
    ("ipa", "ipa", f"ipa font {_LICENSE_PATTERN}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE_PATTERN}|ohl)"),
    ("tapr-ohl-1.0", "tapr", f"tapr open hardware {_LICENSE_PATTERN}"),
    ("shl", "solderpad", f"solderpad (?:hardware )?{_LICENSE_PATTERN}"),
    (
        "wtfpl",
        _LICENSE_KEYWORDS,
        f"do what the [^ ]+ you want to public {_LICENSE_PATTERN}",
    ),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE_PATTERN}"),
    ("unlicense", "unlicense", f"(?:the|{_LICENSE_PATTERN}|identifier) unlicense"),
    ("sspl-1.0", "server", f"server side public {_LICENSE_PATTERN}"),
    ("busl", "business", f"business source {_LICENSE_PATTERN}"),
    ("elastic", "elastic", f"elastic {_LICENSE_PATTERN}"),
    ("fsl", "functional", f"functional source {_LICENSE_PATTERN}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("parity", "parity", f"parity public {_LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE_PATTERN}"),
    (
        "openrail",
        "openrail rail",
        f"(?:creativeml|bigscience|bigcode) open ?rail(?: m)?|open ?rail(?: m)? {_LICENSE_PATTERN}",
    ),
    (
        "odbl-1.0",
        "database",
        f"(?:open data commons )?open database {_LICENSE_PATTERN}",
    ),
    (
        "odc-by-1.0",
        "attribution odc",
        f"open data commons attribution {_LICENSE_PATTERN}|odc by",
    ),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE_PATTERN}"),
    (
        "ogl-canada-2.0",
        "government",
        f"open government {_LICENSE_PATTERN} (?:– )?canada",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE_PATTERN}"),
    ("opl-uk-3.0", "parliament", f"open parliament {_LICENSE_PATTERN}"),
    ("nlod", "norwegian", f"norwegian {_LICENSE_PATTERN} for open government data"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE_PATTERN}"),
    ("lal", _LICENSE_KEYWORDS, f"free art {_LICENSE_PATTERN}|licence art libre"),
    (
        "cc0-1.0",
        "cc0 commons",
        "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?|creative commons zero",
    ),
    ("cc-pdm-1.0", "domain", "public domain mark"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:hereby )?(?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE_PATTERN} agreement"),
)

# Low-confidence hints: abbreviations and boilerplate phrases that may be ambiguous or uninformative.
HINT_RULES = _make_rules(
    0.4,
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl gpled", "gpl(?:ed)?"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "lppl", "lppl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    (
        "cc",
        "commons",
        f"creative commons (?:{_LICENSE_PATTERN}d?|lizenz)|licen(?:ce|cia|za|ça) creative commons",
    ),
    ("cc", "reserved", "some rights reserved"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

RULES = (
    *DISCLAIMER_RULES,
    *CLAUSE_RULES,
    *URL_RULES,
    *CREATIVE_COMMONS_RULES,
    *VERSIONED_NAME_RULES,
    *BASE_RULES,
    *NAME_RULES,
    *HINT_RULES,
)
