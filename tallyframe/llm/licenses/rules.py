"""Licence detection rules.

Patterns match normalized text: lowercase words joined by single spaces, so `GPL-2.0` becomes
`gpl 2 0`. They match whole words only. Each entry is a label, a keyword that must appear as a word
in every match, and the pattern.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. When two matches overlap, the one with the higher `priority` is kept."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


# Optional prefix before a version number, as in "version 2", "v 2", "v2" or just "2".
_VERSION_PREFIX = r"(?:version |ver |v ?)?"
_LICENSE = r"licen[cs]e"
_PUBLISHED_BY_FSF = r"(?:as published by the free software foundation )?(?:either )?"
_GPL = (
    rf"(?:gnu )?general public {_LICENSE} (?:gpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
)
_LGPL = rf"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
_LIBRARY_GPL = (
    rf"(?:gnu )?library general public {_LICENSE} {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
)
_AGPL = rf"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
_OR_LATER = (
    rf"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_CC = r"(?:creative commons )?attribution"
_NC = r"non ?commercial"
_SA = r"share ?alike"
_ND = r"no ?deriv(?:s|atives|ative works)"
_CC_SITE = r"creativecommons org licenses by"

# Phrases from the body of a licence.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        r"is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "organization",
        r"free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc",
        "fee",
        r"for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        r"for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        r"and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        r"without fee and without a written agreement is hereby granted",
    ),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use of",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "x11",
        "consortium",
        r"the name of the x consortium shall not be used in advertising",
    ),
    (
        "unlicense",
        "unencumbered",
        r"unencumbered software released into the public domain",
    ),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    (
        "openssl",
        "openssl",
        r"this product includes software developed by the openssl project",
    ),
    (
        "apache-2.0",
        "reproduction",
        r"terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    (
        "fsfap",
        "royalty",
        r"are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        r"gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("gfdl", "invariant", r"with no invariant sections (?:with )?no front cover texts"),
    ("ofl", "font", r"with reserved font names?"),
    (
        "cc0-1.0",
        "waived",
        r"ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-by",
        "unrestricted",
        r"unrestricted use distribution and reproduction in any medium",
    ),
)

# Exact licence names, including the version where there are several.
_LICENSE_NAME_PATTERNS = (
    ("gpl-1.0", "general", rf"{_GPL}1(?: 0)?"),
    ("gpl-2.0", "general", rf"{_GPL}2(?: 0)?"),
    ("gpl-3.0", "general", rf"{_GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", rf"{_GPL}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", "general", rf"{_GPL}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0", "general", rf"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "general", rf"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", rf"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", rf"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl-2.0-or-later", "gplv2", rf"gplv2{_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", rf"gplv3{_OR_LATER}"),
    ("lgpl-2.0", "library", rf"{_LIBRARY_GPL}2(?: 0)?"),
    ("lgpl-2.0-or-later", "library", rf"{_LIBRARY_GPL}2(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1", "lesser", rf"{_LGPL}2 1"),
    ("lgpl-3.0", "lesser", rf"{_LGPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", rf"{_LGPL}2 1{_OR_LATER}"),
    ("lgpl-3.0-or-later", "lesser", rf"{_LGPL}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.0", "lgpl", rf"lgpl {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", rf"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lgpl", rf"lgpl {_VERSION_PREFIX}2 1{_OR_LATER}"),
    ("lgpl-3.0-or-later", "lgpl", rf"lgpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("agpl-1.0", "affero", rf"{_AGPL}1(?: 0)?"),
    ("agpl-3.0", "affero", rf"{_AGPL}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", rf"{_AGPL}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "agpl", rf"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0-or-later", "agpl", rf"agpl {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    (
        "gfdl-1.1",
        "documentation",
        rf"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation",
        rf"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        rf"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gfdl-1.2", "gfdl", rf"gfdl {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "gfdl", rf"gfdl {_VERSION_PREFIX}1 3"),
    ("classpath-exception", "classpath", r"classpath exception"),
    ("gcc-exception", "gcc", r"gcc runtime library exception"),
    ("llvm-exception", "llvm", r"llvm exceptions?"),
    ("apache-1.0", "apache", rf"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", rf"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        rf"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", rf"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", rf"{_LICENSE} (?:identifier )?apache 2 0"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("mit", "spdx", r"spdx license identifier mit"),
    ("mit", "opensource", r"opensource org licenses? mit"),
    ("mit", "expat", rf"expat {_LICENSE}"),
    ("mit-0", "mit", r"mit no attribution"),
    ("mit-0", "spdx", r"spdx license identifier mit 0"),
    ("x11", "x11", rf"x11 {_LICENSE}"),
    ("isc", "isc", rf"isc {_LICENSE}"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", rf"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", rf"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", r"bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", rf"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", r"bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-4-clause", "bsd", rf"original bsd {_LICENSE}"),
    ("mpl-1.0", "mozilla", rf"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", rf"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", rf"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", rf"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", rf"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", rf"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", rf"epl (?:{_VERSION_PREFIX}1 0|v10)"),
    ("epl-2.0", "epl", rf"epl (?:{_VERSION_PREFIX}2 0|v20)"),
    ("edl-1.0", "eclipse", rf"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", rf"common public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("ipl-1.0", "ibm", rf"ibm public {_LICENSE}"),
    (
        "cddl-1.0",
        "development",
        rf"common development and distribution {_LICENSE} {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "development",
        rf"common development and distribution {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    ("cddl-1.0", "cddl", rf"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", rf"cddl {_VERSION_PREFIX}1 1"),
    ("eupl-1.1", "european", rf"european union public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "european", rf"european union public {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", rf"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", rf"eupl {_VERSION_PREFIX}1 2"),
    ("cecill-2.0", "cecill", rf"cecill {_VERSION_PREFIX}2(?: 0)?"),
    ("cecill-2.1", "cecill", rf"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("artistic-1.0", "artistic", rf"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", rf"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("perl", "perl", r"under the same terms as perl itself"),
    ("afl-2.1", "academic", rf"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic", rf"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-2.1", "open", rf"open software {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("osl-3.0", "open", rf"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("bsl-1.0", "boost", rf"boost software {_LICENSE}"),
    ("bsl-1.0", "boost", r"boost org license 1 0 txt"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{_LICENSE}"),
    ("psf-2.0", "python", rf"python software foundation {_LICENSE}"),
    (
        "php-3.01",
        "php",
        rf"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("ruby", "ruby", rf"ruby (?:s )?{_LICENSE}|under the same terms as ruby"),
    ("postgresql", "postgresql", rf"postgresql {_LICENSE}"),
    ("openssl", "openssl", rf"openssl {_LICENSE}"),
    ("oldap-2.8", "openldap", rf"openldap public {_LICENSE} {_VERSION_PREFIX}2 8"),
    ("ncsa", "ncsa", rf"ncsa open source {_LICENSE}"),
    ("upl-1.0", "permissive", rf"universal permissive {_LICENSE}"),
    (
        "ecl-2.0",
        "educational",
        rf"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("ms-pl", "microsoft", rf"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", rf"microsoft reciprocal {_LICENSE}"),
    ("apsl-2.0", "apple", rf"apple public source {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("zpl-2.1", "zope", rf"zope public {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "lppl-1.3",
        "latex",
        rf"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3c?",
    ),
    ("cpal-1.0", "attribution", rf"common public attribution {_LICENSE}"),
    ("nasa-1.3", "nasa", rf"nasa open source agreement {_VERSION_PREFIX}1 3"),
    (
        "mulanpsl-2.0",
        "mulan",
        rf"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("blueoak-1.0.0", "oak", rf"blue oak model {_LICENSE}"),
    ("unicode-3.0", "unicode", rf"unicode {_LICENSE} {_VERSION_PREFIX}3"),
    ("w3c", "w3c", rf"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer", rf"beer ware {_LICENSE}"),
    ("ofl-1.1", "font", rf"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", r"ofl 1 1"),
    ("sspl-1.0", "server", rf"server side public {_LICENSE}"),
    ("busl-1.1", "business", rf"business source {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("elastic-2.0", "elastic", rf"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("polyform-noncommercial", "polyform", rf"polyform {_NC}"),
    ("polyform-small-business", "polyform", r"polyform small business"),
    ("commons-clause", "commons", rf"commons clause {_LICENSE} condition"),
    ("openrail-m", "rail", r"open rail m"),
    ("openrail-m", "openrail", r"openrail m"),
    ("cc-by-2.0", "cc", r"cc by 2 0"),
    ("cc-by-2.5", "cc", r"cc by 2 5"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-sa-2.0", "cc", r"cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc", r"cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0"),
    ("cc-by-nd-3.0", "cc", r"cc by nd 3 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0"),
    ("cc-by-nc-2.0", "cc", r"cc by nc 2 0"),
    ("cc-by-nc-3.0", "cc", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0"),
    ("cc-by-nc-sa-2.0", "cc", r"cc by nc sa 2 0"),
    ("cc-by-nc-sa-3.0", "cc", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0"),
    ("cc-by-nc-nd-2.0", "cc", r"cc by nc nd 2 0"),
    ("cc-by-nc-nd-3.0", "cc", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0"),
    ("cc-by-3.0", "attribution", rf"{_CC} 3 0"),
    ("cc-by-4.0", "attribution", rf"{_CC} 4 0"),
    ("cc-by-sa-3.0", "attribution", rf"{_CC} {_SA} 3 0"),
    ("cc-by-sa-4.0", "attribution", rf"{_CC} {_SA} 4 0"),
    ("cc-by-nd-3.0", "attribution", rf"{_CC} {_ND} 3 0"),
    ("cc-by-nd-4.0", "attribution", rf"{_CC} {_ND} 4 0"),
    ("cc-by-nc-3.0", "attribution", rf"{_CC} {_NC} 3 0"),
    ("cc-by-nc-4.0", "attribution", rf"{_CC} {_NC} 4 0"),
    ("cc-by-nc-sa-3.0", "attribution", rf"{_CC} {_NC} {_SA} 3 0"),
    ("cc-by-nc-sa-4.0", "attribution", rf"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-nd-3.0", "attribution", rf"{_CC} {_NC} {_ND} 3 0"),
    ("cc-by-nc-nd-4.0", "attribution", rf"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by-3.0", "creativecommons", rf"{_CC_SITE} 3 0"),
    ("cc-by-4.0", "creativecommons", rf"{_CC_SITE} 4 0"),
    ("cc-by-sa-3.0", "creativecommons", rf"{_CC_SITE} sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", rf"{_CC_SITE} sa 4 0"),
    ("cc-by-nd-4.0", "creativecommons", rf"{_CC_SITE} nd 4 0"),
    ("cc-by-nc-4.0", "creativecommons", rf"{_CC_SITE} nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", rf"{_CC_SITE} nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", rf"{_CC_SITE} nc nd 4 0"),
    ("cc0-1.0", "cc0", r"cc0"),
    ("cc0-1.0", "commons", r"creative commons zero"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "mark", r"public domain mark"),
    ("odbl-1.0", "database", rf"open database {_LICENSE}"),
    ("odbl-1.0", "odbl", r"odbl"),
    ("odc-by-1.0", "commons", rf"open data commons attribution {_LICENSE}"),
    ("odc-by-1.0", "odc", r"odc by"),
    ("pddl-1.0", "dedication", rf"public domain dedication and {_LICENSE}"),
    ("cdla-permissive-1.0", "cdla", r"cdla permissive 1 0"),
    ("cdla-permissive-2.0", "cdla", r"cdla permissive 2 0"),
    ("cdla-sharing-1.0", "cdla", r"cdla sharing 1 0"),
    (
        "ogl-uk-3.0",
        "government",
        rf"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada", "government", rf"open government {_LICENSE} canada"),
    (
        "etalab-2.0",
        "ouverte",
        rf"licence ouverte (?:open licence )?{_VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        rf"datenlizenz deutschland namensnennung {_VERSION_PREFIX}2 0",
    ),
    ("dl-de-zero-2.0", "datenlizenz", r"datenlizenz deutschland zero"),
    (
        "lal-1.3",
        "art",
        rf"(?:free art {_LICENSE}|licence art libre) {_VERSION_PREFIX}1 3",
    ),
)

# Base names of the four most common licence families. Their positions are reported even when a
# longer match contains them.
_BASE_PHRASES = (
    ("gpl", "gnu", r"gnu general public license"),
    ("apache", "apache", r"apache license"),
    ("cc-by", "cc", r"cc by"),
    ("mit", "mit", r"mit license"),
)

# Licence families, without a version.
_LICENSE_FAMILY_PATTERNS = (
    ("gpl", "gnu", r"gnu (?:gpl|general public licence)"),
    ("gpl", "gpl", rf"under (?:the )?gpl|gpl {_LICENSE}d?"),
    ("gpl", "générale", r"licence publique générale gnu"),
    ("gpl", "licencia", r"licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser", rf"(?:gnu )?lesser general public {_LICENSE}"),
    ("lgpl", "lgpl", r"lgpl"),
    ("agpl", "affero", rf"(?:gnu )?affero (?:gpl|general public {_LICENSE})"),
    ("agpl", "agpl", r"agpl"),
    ("gfdl", "documentation", rf"gnu free documentation {_LICENSE}"),
    ("gfdl", "dokumentation", r"gnu lizenz für freie dokumentation"),
    (
        "apache",
        "apache",
        rf"apache (?:licence|lizenz|software {_LICENSE})|licen(?:ce|cia) apache",
    ),
    (
        "mit",
        "mit",
        rf"mit (?:licence|{_LICENSE}d|style {_LICENSE})|licen(?:ce|cia) mit",
    ),
    ("mit", "lizenz", r"der mit lizenz"),
    ("bsd", "bsd", rf"bsd (?:style )?{_LICENSE}d?"),
    ("mpl", "mozilla", rf"mozilla public {_LICENSE}"),
    ("epl", "eclipse", rf"eclipse public {_LICENSE}"),
    ("cddl", "development", rf"common development and distribution {_LICENSE}"),
    ("eupl", "european", rf"european union public {_LICENSE}"),
    ("cecill", "cecill", r"cecill"),
    ("artistic", "artistic", rf"under the (?:terms of the )?artistic {_LICENSE}"),
    ("ofl", "font", rf"open font {_LICENSE}"),
    ("ogl", "government", rf"open government {_LICENSE}"),
    ("cdla", "community", rf"community data {_LICENSE} agreement"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    (
        "cc-by",
        "commons",
        r"creative commons (?:attribution|namensnennung|atribución|paternité)",
    ),
    ("cc-by-sa", "attribution", rf"{_CC} {_SA}"),
    ("cc-by-nd", "attribution", rf"{_CC} {_ND}"),
    ("cc-by-nc", "attribution", rf"{_CC} {_NC}"),
    ("cc-by-nc-sa", "attribution", rf"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", rf"{_CC} {_NC} {_ND}"),
)

# Rights statements that do not name a licence.
_STATEMENT_PATTERNS = (
    ("creative-commons", "commons", r"creative commons"),
    (
        "public-domain",
        "domain",
        r"(?:(?:is|are|placed) in|into|dedicated to) the public domain",
    ),
    ("public-domain", "gemeinfrei", r"gemeinfrei"),
    ("public-domain", "domaine", r"dans le domaine public"),
    ("public-domain", "dominio", r"(?:de|en el) dominio público"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", r"tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", r"todos los derechos reservados"),
    ("all-rights-reserved", "direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "diritti", r"tutti i diritti riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        r"proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", rf"end user {_LICENSE} agreement"),
    ("no-redistribution", "reproduced", r"no part of this [a-z]+ may be reproduced"),
    ("no-redistribution", "redistributed", r"may not be (?:[a-z]+ ){0,4}redistributed"),
    (
        "non-commercial",
        "only",
        rf"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "only", r"for (?:academic|research) (?:use|purposes) only"),
    ("mining-reserved", "mining", r"including those for text and data mining"),
)


def _build_rules(
    entries: tuple[tuple[str, str, str], ...], priority: int, score: float
) -> list[Rule]:
    return [Rule(*entry, priority, score) for entry in entries]


BASE_RULES = tuple(_build_rules(_BASE_PHRASES, 2, 0.7))
RULES = (
    *_build_rules(_LICENSE_TEXT_PATTERNS, 4, 1.0),
    *_build_rules(_LICENSE_NAME_PATTERNS, 3, 0.9),
    *BASE_RULES,
    *_build_rules(_LICENSE_FAMILY_PATTERNS, 2, 0.7),
    *_build_rules(_STATEMENT_PATTERNS, 1, 0.4),
)
