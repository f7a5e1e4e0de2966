"""Licence detection rules, ordered from highest to lowest priority.

Patterns match whole words in normalised text: lowercased, stripped of ASCII punctuation and joined
by single spaces, so "Version 2.0" becomes ``version 2 0``. Every match must contain one of the
rule's keywords, because the pattern only runs on texts that contain one. Labels follow SPDX
identifiers where available; the phrases come from public licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule. When detections overlap, the higher ``priority`` takes precedence."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_rule_tier(
    priority: int, confidence: float, *entries: tuple[str, str, str]
) -> list[LicenseRule]:
    return [
        LicenseRule(label, tuple(keywords.split()), pattern, priority, confidence)
        for label, keywords, pattern in entries
    ]


_LICENSE_WORD = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_GPL = f"(?:gnu )?general public {_LICENSE_WORD}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE_WORD}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE_WORD}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE_WORD}"
_CDDL = f"common development and distribution {_LICENSE_WORD}"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = (
    f"(?:of the {_LICENSE_WORD} )?or (?:at your option )?(?:any )?(?:later|newer)"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:ative works|atives|s)"
_CC_URL = "creativecommons org licenses"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the |an? )?"

# Excerpts from the full licence texts.
FULL_TEXT_RULES = _build_rule_tier(
    5,
    0.99,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "0bsd",
        "fee",
        "this software for any purpose with or without fee is hereby granted the",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft license for software"),
    (
        "gpl-2.0",
        "guarantee",
        "is intended to guarantee your freedom to share and change free",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft license for software"),
    (
        "lgpl-2.1",
        "designated",
        f"{_LGPL} applies to some specially designated software packages",
    ),
    ("lgpl-3.0", "incorporates", f"this version of the {_LGPL} incorporates the terms"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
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
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    ("wtfpl", "want", "you just do what the \\S+ you want to"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("artistic-1.0-perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("fair", "instrument", "provided that this instrument is retained with the works"),
    (
        "blueoak-1.0.0",
        "everyone",
        "gives everyone as much permission to work with this software",
    ),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "curl",
        "promote",
        "in advertising or otherwise to promote the sale use or other dealings",
    ),
)

# Grants that cover the named version or any later version.
OR_LATER_RULES = _build_rule_tier(
    4,
    0.97,
    (
        "gpl-1.0-or-later",
        "general",
        f"{_GPL} {_FSF}{_VERSION_PREFIX}1(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gpl {_VERSION_PREFIX}|gplv)2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gpl {_VERSION_PREFIX}|gplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{_LGPL} {_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{_LGPL} {_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{_LGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)? {_OR_LATER}",
    ),
    ("gfdl-1.2-or-later", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2 {_OR_LATER}"),
    ("gfdl-1.3-or-later", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3 {_OR_LATER}"),
)

# Names, identifiers and URLs that specify a version or variant.
EXACT_NAME_RULES = _build_rule_tier(
    3,
    0.95,
    ("gpl-1.0", "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "general", f"version 2 of the {_GPL}"),
    ("gpl-3.0", "general", f"version 3 of the {_GPL}"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?(?:gpl {_VERSION_PREFIX}|gplv?)2(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?(?:gpl {_VERSION_PREFIX}|gplv?)3(?: 0)?"),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.0", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    ("agpl-1.0", "affero", f"{_AGPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", "affero", f"{_AGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl agplv3", f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 3"),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{_LICENSE_WORD} {_VERSION_PREFIX}1 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{_LICENSE_WORD} {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE_WORD}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSED_UNDER}|{_LICENSE_WORD} (?:identifier )?)apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit", "opensource", "opensource org licenses? mit"),
    (
        "mit-0",
        "mit",
        f"(?:spdx license identifier mit 0|mit 0 {_LICENSE_WORD}|mit no attribution)",
    ),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("0bsd", "0bsd bsd", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("bsd-1-clause", "bsd", "(?:bsd 1 clause|(?:1|one) clause bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE_WORD}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE_WORD}"),
    ("bsd-3-clause-clear", "bsd", f"(?:bsd 3 clause clear|clear bsd {_LICENSE_WORD})"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE_WORD})",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_WORD}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_WORD}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE_WORD}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE_WORD}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE_WORD}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("cddl-1.0", "development cddl", f"(?:{_CDDL}|cddl) {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "development cddl", f"(?:{_CDDL}|cddl) {_VERSION_PREFIX}1 1"),
    (
        "cpl-1.0",
        "common cpl",
        f"(?:common public {_LICENSE_WORD}|cpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE_WORD}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE_WORD}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE_WORD} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE_WORD} )?{_VERSION_PREFIX}2 0"),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE_WORD}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE_WORD}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {_LICENSE_WORD}|osl) {_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE_WORD}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE_WORD}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE_WORD}|apsl) {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE_WORD}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:sil )?(?:open font {_LICENSE_WORD}|ofl) {_VERSION_PREFIX}1 1",
    ),
    (
        "zpl-2.1",
        "zope zpl",
        f"(?:zope public {_LICENSE_WORD}|zpl) {_VERSION_PREFIX}2 1",
    ),
    (
        "php-3.01",
        "php",
        f"(?:php {_LICENSE_WORD} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE_WORD})",
    ),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation|psf) {_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "bsl-1.0",
        "boost bsl",
        f"(?:boost software {_LICENSE_WORD}|bsl) {_VERSION_PREFIX}1 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE_WORD}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE_WORD} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "upl-1.0",
        "permissive upl",
        f"(?:universal permissive {_LICENSE_WORD}|upl) {_VERSION_PREFIX}1 0",
    ),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {_VERSION_PREFIX}2(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE_WORD} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cern-ohl-p-2.0", "cern", "cern ohl p"),
    ("cern-ohl-s-2.0", "cern", "cern ohl s"),
    ("cern-ohl-w-2.0", "cern", "cern ohl w"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE_WORD}|ogl(?: uk)?) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"open government {_LICENSE_WORD} canada"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE_WORD} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE_WORD} agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc-by-2.0", "cc commons", f"(?:cc by|{_CC}) 2 0"),
    ("cc-by-2.5", "cc commons", f"(?:cc by|{_CC}) 2 5"),
    ("cc-by-3.0", "cc commons", f"(?:cc by|{_CC}) 3 0"),
    ("cc-by-4.0", "cc commons", f"(?:cc by|{_CC}) 4 0"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "modification", "attribution pas de modification"),
    ("cc-by-nc", "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc0-1.0", "cc0 zero", "(?:cc0(?: 1 0)?|(?:creative commons|cc) zero)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "mark", "(?:creativecommons org publicdomain|public domain) mark"),
)

# Unversioned licence names, and restrictive notices that grant no rights.
FAMILY_NAME_RULES = _build_rule_tier(
    2,
    0.85,
    ("lgpl", "lesser library", _LGPL),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"(?:{_AGPL}|affero gpl)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation gfdl", f"(?:{_GFDL}|gfdl)"),
    (
        "gpl",
        "gpl",
        f"(?:gnu gpl|{_LICENSED_UNDER}gpl|gpl {_LICENSE_WORD}d?|gnu org licenses gpl)",
    ),
    ("mit", "mit", f"mit (?:style )?{_LICENSE_WORD}d?"),
    ("mit", "mit", f"(?:{_LICENSED_UNDER}|{_LICENSE_WORD} )mit"),
    ("mit", "expat", f"expat {_LICENSE_WORD}"),
    ("x11", "x11", f"x11 {_LICENSE_WORD}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE_WORD}d?"),
    ("bsd", "bsd", f"(?:bsd (?:style |like )?{_LICENSE_WORD}d?|{_LICENSED_UNDER}bsd)"),
    ("isc", "isc", f"isc {_LICENSE_WORD}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {_LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_WORD}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE_WORD}"),
    ("cddl", "development", _CDDL),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE_WORD}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE_WORD}"),
    ("eupl", "european eupl", f"(?:european union public {_LICENSE_WORD}|eupl)"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "perl", f"perl artistic {_LICENSE_WORD}"),
    ("afl", "academic", f"academic free {_LICENSE_WORD}"),
    ("osl", "software", f"open software {_LICENSE_WORD}"),
    ("ms-pl", "microsoft pl", f"(?:microsoft public {_LICENSE_WORD}|ms pl)"),
    ("ms-rl", "microsoft rl", f"(?:microsoft reciprocal {_LICENSE_WORD}|ms rl)"),
    ("qpl-1.0", "q", f"q public {_LICENSE_WORD}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE_WORD}"),
    ("spl-1.0", "sun", f"sun public {_LICENSE_WORD}"),
    ("lpl", "lucent", f"lucent public {_LICENSE_WORD}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE_WORD}"),
    ("lppl", "latex", f"latex project public {_LICENSE_WORD}"),
    ("ofl", "font", f"open font {_LICENSE_WORD}"),
    ("ufl-1.0", "ubuntu", f"ubuntu font {_LICENSE_WORD}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE_WORD}"),
    ("php", "php", f"php {_LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby {_LICENSE_WORD}"),
    ("vim", "vim", f"vim {_LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE_WORD}"),
    ("libpng", "libpng", f"libpng {_LICENSE_WORD}"),
    ("openssl", "openssl", f"openssl {_LICENSE_WORD}"),
    ("oldap", "openldap", f"openldap public {_LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_WORD}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE_WORD}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE_WORD}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE_WORD}"),
    ("icu", "icu", f"icu {_LICENSE_WORD}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE_WORD}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE_WORD}",
    ),
    ("bsl-1.0", "boost", f"boost (?:software )?{_LICENSE_WORD}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE_WORD}"),
    ("unlicense", "unlicense", "unlicense"),
    (
        "wtfpl",
        "wtfpl want",
        f"(?:wtfpl|do what the \\S+ you want to public {_LICENSE_WORD})",
    ),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE_WORD}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE_WORD}"),
    ("sspl-1.0", "side sspl", f"(?:server side public {_LICENSE_WORD}|sspl)"),
    ("busl", "business", f"business source {_LICENSE_WORD}"),
    ("fsl", "functional", f"functional source {_LICENSE_WORD}"),
    ("commons-clause", "clause", "commons clause"),
    ("openrail", "openrail rail", "(?:creativeml |bigscience )?open ?rail m"),
    ("odbl-1.0", "database odbl", f"(?:open database {_LICENSE_WORD}|odbl)"),
    ("odc-by-1.0", "commons odc", "(?:open data commons attribution|odc by)"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE_WORD}"),
    ("ogl", "government", f"open government {_LICENSE_WORD}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("nlod", "norwegian", f"norwegian {_LICENSE_WORD} for open government data"),
    ("lal", "libre art", f"(?:licence art libre|free art {_LICENSE_WORD})"),
    ("opl", "publication", f"open publication {_LICENSE_WORD}"),
    ("cc-by", "commons", _CC),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE_WORD} agreement"),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:file|software|material)",
    ),
    (
        "reserved",
        "reproduced",
        "no part of this (?:publication|book|work) may be reproduced",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-training",
        "train",
        "(?:may|must) not be used to train (?:ai|machine learning) models",
    ),
    ("no-training", "mining", "including (?:those|rights) for text and data mining"),
)

# The three boilerplate phrases that identify most licensed text on the web.
COMMON_PHRASE_RULES = _build_rule_tier(
    1,
    0.7,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Weak signals that suggest licensing terms without identifying a specific licence.
HINT_RULES = _build_rule_tier(
    0,
    0.4,
    ("gpl", "licence", "general public licence"),
    ("cc", "commons", "creative commons"),
    ("cc", "reserved", "some rights reserved"),
    (
        "public-domain",
        "domain",
        "(?:is in|placed in|released into|dedicated to) the public domain",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)\\d\\d"),
)

LICENSE_RULES = (
    *FULL_TEXT_RULES,
    *OR_LATER_RULES,
    *EXACT_NAME_RULES,
    *FAMILY_NAME_RULES,
    *COMMON_PHRASE_RULES,
    *HINT_RULES,
)
