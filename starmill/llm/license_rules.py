"""Pattern-matching rules for license detection.

Patterns match whole words in text normalized to lowercase words separated by single spaces, so
"Apache-2.0" becomes ``apache 2 0``. ``~`` skips up to five words. Each rule has a keyword that
occurs in every match and is used to prefilter texts. Labels are lowercase SPDX identifiers where
available. The phrases are taken from the licenses' own names, notices and texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Match confidence as a percentage. When matches overlap, the higher one takes precedence."""

    HINT = 30
    NAME = 60
    VERSION = 80
    NOTICE = 90
    TEXT = 95
    IDENTIFIER = 100


class Rule(NamedTuple):
    priority: Priority
    label: str
    keyword: str
    pattern: str

    @property
    def regex(self) -> str:
        expanded = self.pattern.replace(" ~", "(?: [^ ]+){0,5}?")
        return f"(?<![^ ])(?:{expanded})(?![^ ])"


# The three generic license names. Reports count their occurrences even where a more specific rule
# also matches.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_LICENSE = "licen[sc]e"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation"
# Extends a hint to overlap the license name after it, so a rule for that name suppresses the hint.
_WILDCARD_WORDS = "(?: [^ ]+){1,6}"

_HINTS = (
    ("unknown", "licensed", f"(?:is|are) licensed (?:to you )?under{_WILDCARD_WORDS}"),
    ("unknown", "distributed", f"distributed under the terms{_WILDCARD_WORDS}"),
    (
        "unknown",
        "license",
        "see (?:the )?(?:accompanying )?(?:file )?license (?:file|txt|md|for)",
    ),
    ("unknown", "copying", "see (?:the )?(?:accompanying )?file copying"),
    ("unknown", "spdx", "spdx license identifier"),
    ("unknown", "dual", "dual licen[sc]ed"),
    ("unknown", "reserved", "some rights reserved"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cc", "commons", "creative commons"),
)

_NAMES = (
    *((label, phrase.split()[0], phrase) for phrase, label in BASE_PHRASES.items()),
    ("mit", "mit", "mit (?:licence|licen[sc]ed|style licen[sc]e)"),
    ("mit", "mit", f"(?:licen[sc]ed under(?: the)?|{_LICENSE}) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", "apache (?:licence|licen[sc]ed|software licen[sc]e)"),
    ("gpl", "gnu", f"gnu (?:gpl|(?:general )?public {_LICENSE})"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gpl|{_GPL})"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("ngpl", "nethack", f"nethack {_GPL}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"artistic {_LICENSE}"),
    ("clartistic", "clarified", f"clarified artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl-1.1", "functional", f"functional source {_LICENSE}"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}"),
    ("rsal", "redis", f"redis source available {_LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("parity", "parity", f"parity public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("ncsa", "illinois", f"university of illinois (?:ncsa )?open source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("spl-1.0", "sun", f"sun public {_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software|document) ~ {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "rail", "open rail m"),
    ("cc0-1.0", "cc0", "cc0"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-pdm-1.0", "domain", "public domain mark"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|software) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("proprietary", "derechos", "todos los derechos reservados"),
    ("proprietary", "direitos", "todos os direitos reservados"),
    ("proprietary", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) ~ ~ prohibited",
    ),
    ("proprietary", "reproduced", "no part of this ~ may be reproduced"),
    ("noncommercial", "commercial", "not for commercial use"),
    ("noncommercial", "commercial", "for non commercial (?:use|purposes) only"),
    ("noncommercial", "research", "for (?:academic )?research (?:use|purposes) only"),
)

_VARIANTS = (
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "patent", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause"),
    ("bsd-3-clause", "bsd", "(?:(?:3|three) clause|new|revised|modified) bsd"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd"),
    ("mit-0", "mit", "mit no attribution"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
)

_NOTICES = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", f"governed by (?:an?|the) mit (?:style )?{_LICENSE}"),
    ("bsd", "bsd", f"governed by a bsd style {_LICENSE}"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("php-3.01", "php", f"subject to version 3 01 of the php {_LICENSE}"),
    ("artistic-1.0-perl", "perl", "under the same terms as (?:the )?perl"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("cddl", "cddl", "cddl header start"),
    ("eupl", "eupl", "subsequent versions of the eupl"),
    ("gutenberg", "gutenberg", f"under the terms of the project gutenberg {_LICENSE}"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|united states) government",
    ),
    (
        "cc-by",
        "unrestricted",
        "unrestricted use distribution and reproduction in any medium",
    ),
)

_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy "
        "of this software",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-2-clause-views",
        "conclusions",
        "the views and conclusions contained in the software",
    ),
    ("0bsd", "fee", "for any purpose with or without fee is hereby granted"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "gpl-2.0",
        "freedom",
        f"change it by contrast the gnu {_GPL} is intended to guarantee your "
        "freedom",
    ),
    ("gpl-3.0", "copyleft", f"the gnu {_GPL} is a free copyleft {_LICENSE}"),
    ("agpl-3.0", "copyleft", f"the gnu affero {_GPL} is a free copyleft {_LICENSE}"),
    ("lgpl-2.1", "lesser", "this is the first released version of the lesser gpl"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser {_GPL} incorporates the terms and conditions of version 3"
        f"(?: of the gnu {_GPL})?",
    ),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        f"program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("ms-pl", "governs", f"this {_LICENSE} governs use of the accompanying software"),
    ("artistic-1.0", "semblance", "maintains some semblance of artistic control"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
)

# Versioned license families as (abbreviation, full-name keyword, full-name pattern, versions).
_FAMILIES = (
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", ("1.0", "1.1", "2.0")),
    ("gpl", "general", f"(?:gnu )?{_GPL}", ("1.0", "2.0", "3.0")),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}", ("2.0", "2.1", "3.0")),
    ("agpl", "affero", f"(?:gnu )?affero {_GPL}", ("1.0", "3.0")),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE}",
        ("1.1", "1.2", "1.3"),
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", ("1.0", "2.0")),
    (
        "cddl",
        "development",
        f"common development and distribution {_LICENSE}",
        ("1.0", "1.1"),
    ),
    ("eupl", "european", f"european union public {_LICENSE}", ("1.1", "1.2")),
    ("artistic", "artistic", f"artistic {_LICENSE}", ("1.0", "2.0")),
    ("afl", "academic", f"academic free {_LICENSE}", ("2.1", "3.0")),
    ("osl", "software", f"open software {_LICENSE}", ("2.1", "3.0")),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", ("1.0", "1.1")),
)
_WITH_LATER_VERSIONS = ("gpl", "lgpl", "agpl", "gfdl")
_UNVERSIONED_IDENTIFIERS = (
    "0bsd bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0 busl-1.1 cc0-1.0 isc mit mit-0 ms-pl ncsa "
    "postgresql sspl-1.0 unlicense upl-1.0 wtfpl x11 zlib"
).split()

# Creative Commons license conditions, their valid combinations and the license versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _make_spdx_rule(label: str) -> Rule:
    normalized_label = label.replace("-", " ").replace(".", " ")
    return Rule(
        Priority.IDENTIFIER,
        label,
        "spdx",
        f"spdx license identifier {normalized_label}",
    )


def _generate_versioned_rules() -> Iterator[Rule]:
    for family, keyword, name, versions in _FAMILIES:
        for version in versions:
            label, (major, minor) = f"{family}-{version}", version.split(".")
            number_pattern = (
                f"{major}(?: 0|(?! [1-9](?![^ ])))"
                if minor == "0"
                else f"{major} {minor}"
            )
            version_pattern = f"(?:version |v ?)?{number_pattern}"
            variants = (
                (
                    keyword,
                    f"{name}(?: {family})?(?: {_FSF})?(?: either)? {version_pattern}",
                ),
                (keyword, f"version {number_pattern} of the {name}"),
                (family, f"{family} {version_pattern}"),
                (f"{family}v{major}", f"{family}v{number_pattern}"),
            )
            yield from (Rule(Priority.VERSION, label, *variant) for variant in variants)
            yield _make_spdx_rule(label)
            if family in _WITH_LATER_VERSIONS:
                or_later_suffix = (
                    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later"
                )
                for variant_keyword, pattern in variants:
                    yield Rule(
                        Priority.VERSION,
                        f"{label}-or-later",
                        variant_keyword,
                        pattern + or_later_suffix,
                    )
                yield _make_spdx_rule(f"{label}-or-later")


def _generate_creative_commons_rules() -> Iterator[Rule]:
    for code in _CC_LICENSES:
        full_name = " ".join(_CC_CONDITIONS[condition] for condition in code.split())
        for version in ("", *_CC_VERSIONS):
            label = "-".join(["cc", *code.split(), *version.split()])
            version_suffix = (
                f" (?:{_LICENSE} )?(?:version )?{version.replace('.', ' ')}"
                if version
                else ""
            )
            priority = Priority.VERSION if version else Priority.NAME
            yield Rule(priority, label, "cc", f"cc {code}{version_suffix}")
            yield Rule(
                priority,
                label,
                "commons",
                f"creative commons (?:{full_name}|{code}){version_suffix}",
            )
            url_pattern = f"creativecommons org licenses {code}{version_suffix}"
            yield Rule(Priority.NOTICE, label, "creativecommons", url_pattern)


def _build_sorted_rules() -> list[Rule]:
    specs_by_priority = {
        Priority.TEXT: _TEXTS,
        Priority.NOTICE: _NOTICES,
        Priority.VERSION: _VARIANTS,
        Priority.NAME: _NAMES,
        Priority.HINT: _HINTS,
    }
    rules = [
        Rule(priority, *spec)
        for priority, specs in specs_by_priority.items()
        for spec in specs
    ]
    rules += [
        *map(_make_spdx_rule, _UNVERSIONED_IDENTIFIERS),
        *_generate_versioned_rules(),
        *_generate_creative_commons_rules(),
    ]
    return sorted(rules, key=lambda rule: -rule.priority)


RULES = tuple(_build_sorted_rules())
