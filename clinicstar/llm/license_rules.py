"""Regex patterns for detecting licence statements, grouped by label.

Patterns are matched against normalised text: words are lower-cased and joined by single spaces, so
"Apache-2.0" becomes ``apache 2 0``. The one upper-case word in a pattern is its keyword. Every
match contains it, so texts without it are skipped. ``license`` also matches ``licence``.
Quoted wording comes from the public licence texts.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class Rule(NamedTuple):
    """Detection rule. ``confidence`` is also its priority; unlabelled rules only suppress others."""

    label: str
    keyword: str
    pattern: str
    confidence: float


_VERSION_PREFIX = r"(version |ver |v ?)?"
_UNDER = r"under (the terms of )?(the |an? )?"
_CC = r"creative COMMONS (license )?attribution"
_NC = r"non ?commercial"
_SA = r"share ?alike"
_ND = r"no ?deriv(s|atives?( works)?)"
_BY_FSF = r"as published by the free software foundation (either )?version"

# False positives and negated licence statements.
_SUPPRESSION_PATTERNS = {
    "": [
        rf"NOT (licensed|released|distributed|available) {_UNDER}\w+( license)?",
        rf"no LONGER (licensed|released|distributed|available) {_UNDER}\w+( license)?",
        r"not (yet )?in the public DOMAIN",
        r"public DOMAIN (names?|registry|controllers?)",
        r"(driver s|drivers|driving|fishing|hunting|liquor|marriage) LICENSE( agreement)?",
        r"LICENSE plates?",
        r"(took|takes?|taking|some) ARTISTIC license",
        r"\d+ CC by (volume|weight|injection|mouth)",
    ],
}

# Sentences from the body or the standard notice of a licence.
_LICENSE_TEXT_PATTERNS = {
    "mit": [
        r"permission is HEREBY granted free of charge to any person obtaining a copy of this",
        r"shall be included in all copies or substantial PORTIONS of the software",
    ],
    "isc": [
        r"distribute this software for any purpose with or without FEE is hereby granted"
    ],
    "apache-2": [
        r"www APACHE org licenses license 2 0",
        r"APACHE license version 2 0 january 2004",
        r"licensed to the APACHE software foundation asf under one or more",
    ],
    "bsd": [
        r"REDISTRIBUTION and use in source and binary forms with or without modification",
        r"REDISTRIBUTIONS of source code must retain the above copyright notice",
        r"REDISTRIBUTIONS in binary form must reproduce the above copyright notice",
    ],
    "bsd-3-clause": [
        r"NEITHER the names? of ([^ ]+ ){1,12}nor the names of its contributors"
    ],
    "bsd-4-clause": [
        r"all ADVERTISING materials mentioning features or use of this software"
    ],
    "gpl-2": [
        rf"GNU general public license {_BY_FSF} 2",
        r"GNU org licenses (old licenses )?gpl 2",
    ],
    "gpl-3": [rf"GNU general public license {_BY_FSF} 3", r"GNU org licenses gpl 3"],
    "lgpl-2": [rf"GNU library general public license {_BY_FSF} 2"],
    "lgpl-2.1": [rf"GNU lesser general public license {_BY_FSF} 2 1"],
    "lgpl-3": [
        rf"GNU lesser general public license {_BY_FSF} 3",
        r"GNU org licenses lgpl 3",
    ],
    "agpl-3": [
        rf"GNU affero general public license {_BY_FSF} 3",
        r"GNU org licenses agpl",
    ],
    "gfdl": [
        r"with no INVARIANT sections no front cover texts",
        r"GNU org (licenses|copyleft) fdl",
    ],
    "mpl-2": [
        r"a copy of the MPL was not distributed with this file",
        r"mozilla org MPL 2 0",
    ],
    "epl-1": [r"eclipse org legal EPL v10"],
    "epl-2": [r"eclipse org legal EPL (2 0|v20)"],
    "bsl-1": [
        r"BOOST org license 1 0",
        r"to any person or ORGANIZATION obtaining a copy of the",
    ],
    "zlib": [
        r"the origin of this software must not be MISREPRESENTED",
        r"ALTERED source versions must be plainly marked as such",
    ],
    "unlicense": [r"free and UNENCUMBERED software released into the public domain"],
    "json": [r"the software shall be used for good not EVIL"],
    "beerware": [r"you can buy me a BEER in return"],
    "openssl": [r"this product includes software developed by the OPENSSL project"],
    "ofl-1.1": [r"SIL open font license version 1 1", r"scripts SIL org ofl"],
    "cc0": [
        r"CREATIVECOMMONS org publicdomain zero",
        r"has WAIVED all copyright and related",
    ],
    "public-domain": [r"CREATIVECOMMONS org publicdomain mark"],
    "cc-by": [r"CREATIVECOMMONS org licenses by"],
    "cc-by-sa": [r"CREATIVECOMMONS org licenses by sa"],
    "cc-by-nd": [r"CREATIVECOMMONS org licenses by nd"],
    "cc-by-nc": [r"CREATIVECOMMONS org licenses by nc"],
    "cc-by-nc-sa": [r"CREATIVECOMMONS org licenses by nc sa"],
    "cc-by-nc-nd": [r"CREATIVECOMMONS org licenses by (nc nd|nd nc)"],
    "odbl": [r"OPENDATACOMMONS org licenses odbl"],
    "odc-by": [r"OPENDATACOMMONS org licenses by"],
    "gutenberg": [r"this EBOOK is for the use of anyone anywhere"],
    "sqlite-blessing": [r"in place of a legal notice here is a BLESSING"],
}

# Licence names that identify a specific version or variant.
_VARIANT_PATTERNS = {
    "mit-0": [r"MIT no attribution", r"identifier MIT 0"],
    "apache-1.1": [
        rf"APACHE (software )?license {_VERSION_PREFIX}1 1",
        r"identifier APACHE 1 1",
    ],
    "apache-2": [
        rf"APACHE (software )?license {_VERSION_PREFIX}2( 0)?",
        rf"APACHE {_VERSION_PREFIX}2( 0)? licensed?",
        rf"({_UNDER}|license |identifier )APACHE {_VERSION_PREFIX}2( 0)?",
    ],
    "0bsd": [r"0BSD", r"BSD zero clause", r"zero clause BSD"],
    "bsd-2-clause": [
        r"BSD (2|two) clause",
        r"(2|two) clause BSD",
        r"simplified BSD license",
    ],
    "bsd-3-clause": [
        r"BSD (3|three) clause",
        r"(3|three) clause BSD",
        r"(new|modified|revised) BSD license",
    ],
    "bsd-4-clause": [r"BSD (4|four) clause", r"original BSD license"],
    "gpl-1": [rf"GENERAL public license {_VERSION_PREFIX}1", r"GPLV1"],
    "gpl-2": [
        rf"GENERAL public license (gpl )?{_VERSION_PREFIX}2( 0)?",
        r"version 2 of the GNU general public license",
        rf"GPL {_VERSION_PREFIX}2( 0)?",
        r"GPLV2",
        r"GPL2",
    ],
    "gpl-3": [
        rf"GENERAL public license (gpl )?{_VERSION_PREFIX}3( 0)?",
        r"version 3 of the GNU general public license",
        rf"GPL {_VERSION_PREFIX}3( 0)?",
        r"GPLV3",
        r"GPL3",
    ],
    "lgpl-2": [
        rf"LIBRARY general public license {_VERSION_PREFIX}2( 0)?",
        rf"LGPL {_VERSION_PREFIX}2( 0)?",
        r"LGPLV2",
    ],
    "lgpl-2.1": [
        rf"LESSER general public license {_VERSION_PREFIX}2 1",
        rf"LGPL {_VERSION_PREFIX}2 1",
        r"LGPLV2 1",
    ],
    "lgpl-3": [
        rf"LESSER general public license {_VERSION_PREFIX}3( 0)?",
        rf"LGPL {_VERSION_PREFIX}3( 0)?",
        r"LGPLV3",
    ],
    "agpl-3": [
        rf"AFFERO general public license {_VERSION_PREFIX}3( 0)?",
        rf"AGPL {_VERSION_PREFIX}3( 0)?",
        r"AGPLV3",
    ],
    "gfdl-1.2": [
        rf"free DOCUMENTATION license {_VERSION_PREFIX}1 2",
        rf"GFDL {_VERSION_PREFIX}1 2",
    ],
    "gfdl-1.3": [
        rf"free DOCUMENTATION license {_VERSION_PREFIX}1 3",
        rf"GFDL {_VERSION_PREFIX}1 3",
    ],
    "mpl-1.1": [
        rf"MOZILLA public license {_VERSION_PREFIX}1 1",
        rf"MPL {_VERSION_PREFIX}1 1",
    ],
    "mpl-2": [
        rf"MOZILLA public license {_VERSION_PREFIX}2( 0)?",
        rf"MPL {_VERSION_PREFIX}2 0",
        r"MPLV2",
    ],
    "epl-1": [
        rf"ECLIPSE public license {_VERSION_PREFIX}1( 0)?",
        rf"EPL {_VERSION_PREFIX}1 0",
    ],
    "epl-2": [
        rf"ECLIPSE public license {_VERSION_PREFIX}2( 0)?",
        rf"EPL {_VERSION_PREFIX}2 0",
    ],
    "eupl-1.1": [
        rf"EUROPEAN union public license {_VERSION_PREFIX}1 1",
        rf"EUPL {_VERSION_PREFIX}1 1",
    ],
    "eupl-1.2": [
        rf"EUROPEAN union public license {_VERSION_PREFIX}1 2",
        rf"EUPL {_VERSION_PREFIX}1 2",
    ],
    "cddl-1": [rf"CDDL {_VERSION_PREFIX}1 0"],
    "cddl-1.1": [rf"CDDL {_VERSION_PREFIX}1 1"],
    "artistic-1": [rf"ARTISTIC (license )?{_VERSION_PREFIX}1 0"],
    "artistic-2": [rf"ARTISTIC (license )?{_VERSION_PREFIX}2 0"],
    "afl-3": [rf"ACADEMIC free license {_VERSION_PREFIX}3( 0)?", r"AFL 3 0"],
    "osl-3": [rf"open SOFTWARE license {_VERSION_PREFIX}3( 0)?", r"OSL 3 0"],
    "ecl-2": [rf"EDUCATIONAL community license {_VERSION_PREFIX}2( 0)?", r"ECL 2 0"],
    "bsl-1": [r"BOOST software license", r"BSL 1 0"],
    "busl-1.1": [r"BUSINESS source license", r"BUSL 1 1"],
    "elastic-2": [rf"ELASTIC license {_VERSION_PREFIX}2( 0)?", r"ELV2"],
    "ofl-1.1": [rf"open FONT license {_VERSION_PREFIX}1 1", r"OFL 1 1"],
    "cecill-b": [r"CECILL b"],
    "cecill-c": [r"CECILL c"],
    "cc0": [r"CC0", r"creative COMMONS zero", r"CC zero"],
    "cc-by": [_CC, r"CC by \d \d", rf"({_UNDER}|license )CC by(?! (nc|nd|sa) )"],
    "cc-by-sa": [rf"{_CC} {_SA}", r"CC by sa", rf"ATTRIBUTION {_SA} \d \d"],
    "cc-by-nd": [rf"{_CC} {_ND}", r"CC by nd", rf"ATTRIBUTION {_ND} \d \d"],
    "cc-by-nc": [rf"{_CC} {_NC}", r"CC by nc", rf"ATTRIBUTION {_NC} \d \d"],
    "cc-by-nc-sa": [
        rf"{_CC} {_NC} {_SA}",
        r"CC by nc sa",
        rf"ATTRIBUTION {_NC} {_SA} \d \d",
    ],
    "cc-by-nc-nd": [
        rf"{_CC} {_NC} {_ND}",
        r"CC by nc nd",
        rf"ATTRIBUTION {_NC} {_ND} \d \d",
    ],
    "cdla-permissive": [
        r"COMMUNITY data license agreement permissive",
        r"CDLA permissive",
    ],
    "cdla-sharing": [r"COMMUNITY data license agreement sharing", r"CDLA sharing"],
    "polyform-noncommercial": [rf"POLYFORM {_NC}"],
}

# Licence names with a single or unspecified version.
_FAMILY_PATTERNS = {
    "mit": [
        r"MIT (style |x11 )?licensed?",
        r"(license|identifier) MIT",
        rf"(licensed|released|distributed) {_UNDER}MIT",
        r"EXPAT license",
    ],
    "x11": [r"X11 license"],
    "isc": [r"ISC licensed?", r"(license|identifier) ISC"],
    "apache": [r"APACHE (software |style )?licensed?"],
    "bsd": [r"BSD (style |like )?licensed?", r"license BSD"],
    "bsd-2-clause": [r"FREEBSD license"],
    "gpl": [
        r"(gnu )?GENERAL public license",
        r"GNU public license",
        r"gnu GPL",
        rf"{_UNDER}GPL",
    ],
    "lgpl": [
        r"(gnu )?(lesser|library) GENERAL public license",
        r"(gnu )?lesser GPL",
        r"LGPL",
    ],
    "agpl": [r"(gnu )?AFFERO (general public license|gpl)", r"AGPL"],
    "gfdl": [r"(gnu )?free DOCUMENTATION license", r"GFDL", r"gnu FDL"],
    "mpl": [r"MOZILLA public license"],
    "epl": [r"ECLIPSE public license"],
    "edl": [r"ECLIPSE distribution license"],
    "eupl": [r"EUROPEAN union public license", r"EUPL"],
    "cddl": [r"common DEVELOPMENT and distribution license", r"CDDL"],
    "cpl": [r"COMMON public license"],
    "cpal": [r"common public ATTRIBUTION license"],
    "artistic": [rf"({_UNDER}|perl )ARTISTIC license", r"same terms as PERL itself"],
    "afl": [r"ACADEMIC free license"],
    "osl": [r"open SOFTWARE license"],
    "ms-pl": [r"MICROSOFT public license", r"identifier MS pl"],
    "ms-rl": [r"MICROSOFT reciprocal license", r"identifier MS rl"],
    "apsl": [r"APPLE public source license", r"APSL 2 0"],
    "upl": [r"universal PERMISSIVE license", r"UPL 1 0"],
    "ncsa": [r"NCSA open source license"],
    "psf": [r"PYTHON software foundation license", r"PSF (license|2 0)"],
    "php": [r"the PHP license"],
    "ruby": [r"the RUBY license"],
    "postgresql": [r"POSTGRESQL license"],
    "openssl": [r"OPENSSL license"],
    "zlib": [r"ZLIB (libpng )?license", r"identifier ZLIB"],
    "zpl": [r"ZOPE public license"],
    "lppl": [r"LATEX project public license", r"LPPL"],
    "w3c": [r"W3C (software |document )(and document |notice and )?license"],
    "unicode": [r"UNICODE (inc )?license"],
    "cecill": [r"CECILL"],
    "mulan-psl": [r"MULAN (psl|permissive software license)", r"MULANPSL"],
    "blue-oak": [r"blue OAK model license"],
    "unlicense": [r"UNLICENSE"],
    "wtfpl": [r"WTFPL"],
    "beerware": [r"BEER ware license", r"BEERWARE"],
    "sspl": [r"SERVER side public license", r"SSPL"],
    "commons-clause": [r"COMMONS clause"],
    "hippocratic": [r"HIPPOCRATIC license"],
    "openrail": [r"OPENRAIL", r"open RAIL m", r"RESPONSIBLE ai license"],
    "ofl": [r"open FONT license"],
    "odbl": [r"open DATABASE license", r"ODBL"],
    "odc-by": [r"open data COMMONS attribution license", r"ODC by"],
    "pddl": [r"public domain DEDICATION and license", r"PDDL 1 0"],
    "ogl": [r"open GOVERNMENT license", r"OGL (uk|canada)"],
    "etalab": [r"license OUVERTE", r"ETALAB 2 0"],
    "dl-de": [r"DATENLIZENZ deutschland"],
    "free-art": [r"free ART license", r"license art LIBRE"],
    "opl": [r"open PUBLICATION license"],
    "gutenberg": [r"project GUTENBERG (tm )?license"],
    "creative-commons": [
        r"creative COMMONS (license|lizenz)",
        r"(license|licencia|licenza) creative COMMONS",
    ],
}

# Rights statements that do not name a licence.
_STATEMENT_PATTERNS = {
    "all-rights-reserved": [
        r"all rights (are )?RESERVED",
        r"alle rechte VORBEHALTEN",
        r"tous DROITS r[^ ]+serv[^ ]+s",
        r"todos los derechos RESERVADOS",
        r"todos os direitos RESERVADOS",
        r"tutti i diritti (sono )?RISERVATI",
        r"alle rechten VOORBEHOUDEN",
    ],
    "proprietary": [
        r"PROPRIETARY and confidential",
        r"confidential and PROPRIETARY",
        r"end user license AGREEMENT",
        r"no part of this \w+ may be REPRODUCED",
        r"unauthori[sz]ed (copying|reproduction|distribution) ([^ ]+ ){0,10}PROHIBITED",
        r"may not be (\w+ ){0,4}(reproduced|redistributed) without (\w+ ){0,4}PERMISSION",
        r"may not be published broadcast REWRITTEN or redistributed",
    ],
    "non-commercial": [
        r"for (personal (and )?)?non COMMERCIAL (use|purposes) only",
        r"for (personal (and )?)?NONCOMMERCIAL (use|purposes) only",
        r"not for COMMERCIAL use",
        r"COMMERCIAL use is (strictly )?(prohibited|forbidden|not permitted)",
    ],
    "research-only": [r"for (academic )?RESEARCH (use|purposes) only"],
    "no-ai-training": [
        r"NOAI",
        r"(may|must) not be USED (to train|for training) (\w+ ){0,3}(ai|models?)",
        r"text and data MINING (\w+ ){0,6}(reserved|prohibited)",
    ],
    "public-domain": [
        r"(released|placed|dedicated|donated) (in|into|to) the public DOMAIN",
        r"(work|file|code|text|image|book) is in the public DOMAIN",
        r"no known COPYRIGHT restrictions",
        r"no rights RESERVED",
    ],
    "us-government": [r"work of the (united states|u s|us) (federal )?GOVERNMENT"],
}

# Weak indicators that licence terms apply.
_HINT_PATTERNS = {
    "copyright": [r"COPYRIGHT (c |© ?)?(19|20)\d\d", r"protected by COPYRIGHT"],
    "unknown-license": [
        r"SPDX license identifier",
        r"dual LICENSED",
        r"some rights RESERVED",
        r"see the (accompanying )?LICENSE file",
    ],
}


def _rules(
    patterns_by_label: Mapping[str, Sequence[str]], confidence: float
) -> Iterator[Rule]:
    for label, patterns in patterns_by_label.items():
        for pattern in patterns:
            (keyword,) = re.findall(r"[0-9]*[A-Z][A-Z0-9]*", pattern)
            normalised_pattern = pattern.replace("license", "licen[sc]e").lower()
            yield Rule(label, keyword.lower(), normalised_pattern, confidence)


RULES = (
    *_rules(_SUPPRESSION_PATTERNS, 1.0),
    *_rules(_LICENSE_TEXT_PATTERNS, 0.99),
    *_rules(_VARIANT_PATTERNS, 0.95),
    *_rules(_FAMILY_PATTERNS, 0.85),
    *_rules(_STATEMENT_PATTERNS, 0.7),
    *_rules(_HINT_PATTERNS, 0.4),
)
