"""Signature rules for license detection.

A pattern is a regular expression over whole, normalised words: lowercase, single-spaced and without punctuation, so
"CC BY-SA 4.0" becomes ``cc by sa 4 0``. A ``#`` marks the keyword, or a parenthesised alternation of keywords. The
pattern is only evaluated where its keyword occurs, so the keyword should be its rarest word. The context window is
sized from the number of words the pattern can match, so any repetition that spans words must have an upper bound.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

KEYWORD = re.compile(
    r"[^#]*#(?:([^ ()|?*+\[\\]+)|\(([^ ()?*+\[\\]+)\))(?=$| |\( )[^#]*"
)

# In order: an escape, character class or wildcard; a quantified character; an innermost group, optionally quantified.
CHARACTER_SET = re.compile(r"\\[pP]\{\w+}|\\.|\[(?:\\.|[^]])*]|\.")
REPEATED_CHARACTER = re.compile(r"[^()*+?}](?=[*+{])")
INNERMOST_GROUP = re.compile(r"\(([^()]*)\)(?:([*+]|\{\d+,})|\{(?:\d+,)?(\d+)})?[?+]*")


@dataclass(frozen=True)
class Rule:
    """A detection rule for ``label``. Its ``priority`` (0 to 100) resolves overlaps and is the finding's confidence.

    Matches of a ``firm`` rule are always reported. They are never suppressed and never suppress other matches.
    """

    label: str
    pattern: str
    priority: int
    firm: bool = False

    @property
    def keywords(self) -> list[str]:
        """The keywords that trigger evaluation of the pattern."""
        match = KEYWORD.fullmatch(self.pattern)
        if not match or "'" in self.pattern + self.label:
            raise ValueError(
                f"Expected one whole keyword marked with # and no quote: {self.pattern}"
            )
        return (match[1] or match[2]).split("|")

    @property
    def reach(self) -> int:
        """The maximum number of words the pattern can match, excluding its keyword."""

        def collapse_group(group: re.Match) -> str:
            n_spaces = max(
                alternative.count(" ") for alternative in group[1].split("|")
            )
            if n_spaces and group[2]:
                raise ValueError(
                    f"Give words that repeat an upper bound, such as {{0,9}}: {self.pattern}"
                )
            return " " * n_spaces * int(group[3] or 1)

        simplified = CHARACTER_SET.sub(
            lambda match: " " if _may_be_space(match[0]) else "x", self.pattern
        )
        simplified = "(" + REPEATED_CHARACTER.sub(r"(\g<0>)", simplified) + ")"
        n_groups = 1
        while n_groups:
            simplified, n_groups = INNERMOST_GROUP.subn(collapse_group, simplified)
        return simplified.count(" ")


def _may_be_space(char_pattern: str) -> bool:
    try:
        return bool(re.fullmatch(char_pattern, " "))
    except re.error:
        return True


LICENSE = "licen[sc]e"
LICENSED_UNDER = "(licen[sc]ed|released|distributed|published|available|provided) under (the terms of )?(the |an? )?"
GENERAL_PUBLIC_LICENSE = f"general public {LICENSE}"
CREATIVE_COMMONS = "creative #commons"
CC_LICENSE_URL = "#creativecommons org licenses"
NON_COMMERCIAL = "(non ?commercial)"
SHARE_ALIKE = "(share ?alike)"
NO_DERIVATIVES = "(no ?deriv(ative)?s|no derivative works)"
CC_VERSION = "( [1-4] [05])?"


def _version_pattern(number: str) -> str:
    """Build the pattern for a version number after a license name. A trailing ``.0`` is optional."""
    number = number.replace(".", " ")
    return "(version |ver |v ?)?" + (
        f"{number[:-2]}( 0)?" if number.endswith(" 0") else number
    )


V1, V1_1, V2, V2_1, V3 = map(_version_pattern, ("1.0", "1.1", "2.0", "2.1", "3.0"))
PUBLISHED_BY_FSF = "as published by the free software foundation (either )?"
SPDX = f"#spdx {LICENSE} identifier"

# Three common phrases that are always reported, regardless of overlapping matches.
BASE_PHRASES = (
    ("cc-by", "#cc by"),
    ("gpl", "#general public license"),
    ("reserved", "all rights #reserved"),
)

# Statements that a named license does not apply.
NEGATIONS = (
    (
        "disclaimed",
        f"(not|never|no longer) {LICENSED_UNDER}(gnu )?#(gpl|lgpl|agpl|gplv2|gplv3)",
    ),
    ("disclaimed", f"(not|never|no longer) {LICENSED_UNDER}#(mit|bsd|apache|isc|mpl)"),
    ("disclaimed", f"(not|never|no longer) {LICENSED_UNDER}#gnu"),
    ("disclaimed", f"(not|never|no longer) {LICENSED_UNDER}{CREATIVE_COMMONS}"),
    ("disclaimed", f"(not|never|no longer) {LICENSED_UNDER}#(cc|cc0)"),
    ("disclaimed", "not in the public #domain"),
)

# SPDX identifiers and license URLs.
SPDX_TAGS = (
    ("mit", f"{SPDX} mit"),
    ("mit-0", f"{SPDX} mit 0"),
    ("apache-2.0", f"{SPDX} apache 2 0"),
    ("bsd-2-clause", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", f"{SPDX} bsd 4 clause"),
    ("0bsd", f"{SPDX} 0bsd"),
    ("isc", f"{SPDX} isc"),
    ("zlib", f"{SPDX} zlib"),
    ("bsl-1.0", f"{SPDX} bsl 1 0"),
    ("gpl-2.0", f"{SPDX} gpl 2 0( only| or later)?"),
    ("gpl-3.0", f"{SPDX} gpl 3 0( only| or later)?"),
    ("lgpl-2.1", f"{SPDX} lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", f"{SPDX} lgpl 3 0( only| or later)?"),
    ("agpl-3.0", f"{SPDX} agpl 3 0( only| or later)?"),
    ("mpl-2.0", f"{SPDX} mpl 2 0"),
    ("epl-1.0", f"{SPDX} epl 1 0"),
    ("epl-2.0", f"{SPDX} epl 2 0"),
    ("eupl", f"{SPDX} eupl 1 [12]"),
    ("cc0", f"{SPDX} cc0 1 0"),
    ("unlicense", f"{SPDX} unlicense"),
    ("cc-by", f"{CC_LICENSE_URL} by{CC_VERSION}"),
    ("cc-by-sa", f"{CC_LICENSE_URL} by sa{CC_VERSION}"),
    ("cc-by-nd", f"{CC_LICENSE_URL} by nd{CC_VERSION}"),
    ("cc-by-nc", f"{CC_LICENSE_URL} by nc{CC_VERSION}"),
    ("cc-by-nc-sa", f"{CC_LICENSE_URL} by nc sa{CC_VERSION}"),
    ("cc-by-nc-nd", f"{CC_LICENSE_URL} by (nc nd|nd nc){CC_VERSION}"),
    ("cc0", "#creativecommons org publicdomain zero( 1 0)?"),
    ("public-domain", "#creativecommons org publicdomain mark( 1 0)?"),
    ("apache-2.0", "#apache org licenses license 2 0"),
    ("apache-1.1", "#apache org licenses license 1 1"),
    ("mit", "#opensource org licenses? mit( license)?"),
    ("bsd-2-clause", "#opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "#opensource org licenses? bsd 3 clause"),
    ("isc", "#opensource org licenses? isc"),
    ("gpl-2.0", "#gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "#gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "#gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "#gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "#gnu org licenses agpl( 3 0)?"),
    ("gfdl", "#gnu org (licenses|copyleft) fdl"),
    ("mpl-2.0", "#mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "#eclipse org legal epl v10"),
    ("epl-2.0", "#eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "#boost org license 1 0 txt"),
    ("odbl", "#opendatacommons org licenses odbl"),
    ("odc-by", "#opendatacommons org licenses by"),
    ("pddl", "#opendatacommons org licenses pddl"),
    ("unlicense", "#unlicense org"),
    ("ogl", "#nationalarchives gov uk doc open government licence"),
)

# Excerpts from license texts.
LICENSE_TEXTS = (
    (
        "mit",
        "permission is #hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial #portions of the software",
    ),
    (
        "bsl-1.0",
        "permission is #hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "permission is #hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is #hereby granted provided that",
    ),
    (
        "bsd",
        "#redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "may be used to #endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials #mentioning features or use of this software must display",
    ),
    ("zlib", "the origin of this software must not be #misrepresented"),
    (
        "apache-2.0",
        "licensed to the #apache software foundation (asf )?under one or more contributor license",
    ),
    (
        "apache-2.0",
        "terms and conditions for use #reproduction and distribution 1 definitions",
    ),
    ("mpl-2.0", "if a copy of the #mpl was not distributed with this file"),
    ("gpl-2.0", f"#gnu {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 2"),
    ("gpl-3.0", f"#gnu {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 3"),
    ("lgpl-2.0", f"#gnu library {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 2"),
    ("lgpl-2.1", f"#gnu lesser {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 2 1"),
    ("lgpl-3.0", f"#gnu lesser {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 3"),
    ("agpl-3.0", f"#gnu affero {GENERAL_PUBLIC_LICENSE} {PUBLISHED_BY_FSF}version 3"),
    ("gfdl", "with no #invariant sections (with )?no front cover texts"),
    (
        "unlicense",
        "this is free and #unencumbered software released into the public domain",
    ),
    ("cc0", "has #waived all copyright and related (or|and) neighbou?ring rights"),
    ("json", "the software shall be used for good not #evil"),
    ("beerware", "you can buy me a #beer in return"),
    ("postgresql", "without fee and without a written agreement is #hereby granted"),
    (
        "proprietary",
        "#(unauthorized|unauthorised) copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of this (book|publication|document|work|website) may be #reproduced",
    ),
)

# Names that unambiguously identify a license.
EXACT_NAMES = (
    ("apache-2.0", f"#apache (software )?({LICENSE} )?(version |v ?)?2 0"),
    ("apache-2.0", f"#apache ({LICENSE} (version |v ?)?2|v?2 {LICENSE})"),
    ("apache-1.1", f"#apache (software )?{LICENSE} {V1_1}"),
    ("mit", f"(the|an?) #mit (x11 |expat )?{LICENSE}"),
    ("mit", f"{LICENSED_UNDER}#mit( {LICENSE})?"),
    ("mit-0", "#mit no attribution"),
    ("bsd-2-clause", "#bsd (2|two) clause"),
    ("bsd-2-clause", "((2|two) clause|simplified) #bsd"),
    ("bsd-2-clause", f"#freebsd {LICENSE}"),
    ("bsd-3-clause", "#bsd (3|three) clause"),
    ("bsd-3-clause", "((3|three) clause|new|modified|revised) #bsd"),
    ("bsd-4-clause", "#bsd (4|four) clause"),
    ("bsd-4-clause", "((4|four) clause|original) #bsd"),
    ("0bsd", "#bsd zero clause"),
    ("0bsd", "zero clause #bsd"),
    ("gpl-1.0", f"(gnu )?#{GENERAL_PUBLIC_LICENSE} {V1}"),
    ("gpl-2.0", f"(gnu )?#{GENERAL_PUBLIC_LICENSE} (gpl )?{V2}"),
    ("gpl-3.0", f"(gnu )?#{GENERAL_PUBLIC_LICENSE} (gpl )?{V3}"),
    ("gpl-2.0", f"version 2 of the #gnu {GENERAL_PUBLIC_LICENSE}"),
    ("gpl-3.0", f"version 3 of the #gnu {GENERAL_PUBLIC_LICENSE}"),
    ("gpl-2.0", f"(gnu )?#gpl {V2}"),
    ("gpl-3.0", f"(gnu )?#gpl {V3}"),
    ("gpl-2.0", "(gnu )?#(gplv2|gpl2)"),
    ("gpl-3.0", "(gnu )?#(gplv3|gpl3)"),
    ("lgpl-2.0", f"(gnu )?library #{GENERAL_PUBLIC_LICENSE} {V2}"),
    ("lgpl-2.1", f"(gnu )?#lesser {GENERAL_PUBLIC_LICENSE} (lgpl )?{V2_1}"),
    ("lgpl-3.0", f"(gnu )?#lesser {GENERAL_PUBLIC_LICENSE} (lgpl )?{V3}"),
    ("lgpl-2.1", f"(gnu )?#lgpl {V2_1}"),
    ("lgpl-3.0", f"(gnu )?#lgpl {V3}"),
    ("lgpl-2.1", "(gnu )?#(lgplv2|lgpl2) 1"),
    ("lgpl-3.0", "(gnu )?#(lgplv3|lgpl3)"),
    ("agpl-3.0", f"(gnu )?#affero {GENERAL_PUBLIC_LICENSE} (agpl )?{V3}"),
    ("agpl-3.0", f"(gnu )?#agpl {V3}"),
    ("agpl-3.0", "(gnu )?#(agplv3|agpl3)"),
    ("gfdl", f"#gnu free documentation {LICENSE}"),
    ("mpl-1.1", f"#mozilla public {LICENSE} {V1_1}"),
    ("mpl-2.0", f"#mozilla public {LICENSE} {V2}"),
    ("mpl-1.1", f"#mpl {V1_1}"),
    ("mpl-2.0", f"#mpl {V2}"),
    ("epl-1.0", f"#eclipse public {LICENSE} {V1}"),
    ("epl-2.0", f"#eclipse public {LICENSE} {V2}"),
    ("bsd-3-clause", f"#eclipse distribution {LICENSE}"),
    ("cddl", f"common development and #distribution {LICENSE}"),
    ("cddl", "#cddl (version |v ?)?1 [01]"),
    ("cpl", "common public #(license|licence) (version |v ?)?1 0"),
    ("eupl", "european union public #(license|licence)"),
    ("eupl", "#eupl (version |v ?)?1 [012]"),
    ("cecill", f"#cecill (b|c|{V2}|{LICENSE})"),
    ("artistic-1.0", f"#artistic {LICENSE} {V1}"),
    ("artistic-2.0", f"#artistic {LICENSE} {V2}"),
    ("artistic-1.0", "under the same terms as #perl itself"),
    ("bsl-1.0", f"#boost software {LICENSE}"),
    ("busl", "business source #(license|licence)"),
    ("sspl", "server side public #(license|licence)"),
    ("elastic", f"#elastic {LICENSE} {V2}"),
    (
        "polyform",
        f"#polyform (noncommercial|shield|small business|strict|perimeter) {LICENSE}",
    ),
    ("commons-clause", f"#commons clause {LICENSE} condition"),
    ("ms-pl", f"#microsoft public {LICENSE}"),
    ("ms-rl", f"#microsoft reciprocal {LICENSE}"),
    ("afl", f"#academic free {LICENSE}"),
    ("osl", "open software #(license|licence) (version |v ?)?[123] [01]"),
    ("ecl", f"#educational community {LICENSE}"),
    ("upl", f"universal #permissive {LICENSE}"),
    ("ncsa", f"#ncsa open source {LICENSE}"),
    ("psf", f"#python software foundation {LICENSE}"),
    ("php", f"#php {LICENSE} (version |v ?)?3 01?"),
    ("lppl", f"#latex project public {LICENSE}"),
    ("ofl", f"(sil )?open #font {LICENSE}"),
    ("blue-oak", f"blue #oak model {LICENSE}"),
    ("mulan", f"#mulan (psl|permissive software {LICENSE})"),
    ("unlicense", f"({LICENSED_UNDER}|the )#unlicense"),
    ("cc-by", "#cc by [1-4] [05]"),
    ("cc-by-sa", f"#cc by sa{CC_VERSION}"),
    ("cc-by-nd", f"#cc by nd{CC_VERSION}"),
    ("cc-by-nc", f"#cc by nc{CC_VERSION}"),
    ("cc-by-nc-sa", f"#cc by nc sa{CC_VERSION}"),
    ("cc-by-nc-nd", f"#cc by (nc nd|nd nc){CC_VERSION}"),
    ("cc-by", f"{CREATIVE_COMMONS} (attribution|by){CC_VERSION}"),
    ("cc-by-sa", f"{CREATIVE_COMMONS} (attribution {SHARE_ALIKE}|by sa){CC_VERSION}"),
    (
        "cc-by-nd",
        f"{CREATIVE_COMMONS} (attribution {NO_DERIVATIVES}|by nd){CC_VERSION}",
    ),
    (
        "cc-by-nc",
        f"{CREATIVE_COMMONS} (attribution {NON_COMMERCIAL}|by nc){CC_VERSION}",
    ),
    (
        "cc-by-nc-sa",
        f"{CREATIVE_COMMONS} (attribution {NON_COMMERCIAL} {SHARE_ALIKE}|by nc sa){CC_VERSION}",
    ),
    (
        "cc-by-nc-nd",
        f"{CREATIVE_COMMONS} (attribution {NON_COMMERCIAL} {NO_DERIVATIVES}|by nc nd){CC_VERSION}",
    ),
    (
        "cc-by",
        f"{CREATIVE_COMMONS} (namensnennung|reconocimiento|atribución|paternité)",
    ),
    (
        "cc-by-sa",
        f"{CREATIVE_COMMONS} namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", f"{CREATIVE_COMMONS} (reconocimiento|atribución) compartir ?igual"),
    (
        "cc-by-sa",
        f"{CREATIVE_COMMONS} (attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-nc", f"{CREATIVE_COMMONS} namensnennung nicht ?kommerziell"),
    ("cc-by-nc", f"{CREATIVE_COMMONS} (reconocimiento|atribución) no ?comercial"),
    (
        "cc-by-nc",
        f"{CREATIVE_COMMONS} (attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nd", f"{CREATIVE_COMMONS} namensnennung keine ?bearbeitung(en)?"),
    (
        "cc-by-nd",
        f"{CREATIVE_COMMONS} (reconocimiento|atribución) sin ?(obra ?)?derivadas?",
    ),
    ("cc-by-nd", f"{CREATIVE_COMMONS} (attribution|paternité) pas de modification"),
    ("cc0", "#cc0 (1 0( universal)?|public domain dedication)"),
    ("cc0", f"{CREATIVE_COMMONS} (zero|cc0)"),
    ("odbl", f"open #database {LICENSE}"),
    ("odc-by", f"open data #commons attribution {LICENSE}"),
    ("pddl", f"public domain #dedication and {LICENSE}"),
    ("cdla-permissive", f"(cdla|community data {LICENSE} agreement) #permissive"),
    ("cdla-sharing", f"(cdla|community data {LICENSE} agreement) #sharing"),
    ("ogl", "open government #(license|licence)"),
    ("etalab", "licence #ouverte"),
    ("dl-de", "#datenlizenz deutschland"),
    ("free-art", "free art #(license|licence)"),
    ("free-art", "licence art #libre"),
    ("openrail", "(creativeml |bigscience |bigcode )?#openrail( m)?"),
)

# License family names, and names that are ambiguous in ordinary text.
FAMILY_NAMES = (
    ("apache", f"#apache (software )?{LICENSE}d?"),
    ("mit", f"#mit {LICENSE}d?"),
    ("mit", f"({LICENSE}|licencia) #mit"),
    ("mit", f"#(expat|x11) {LICENSE}"),
    ("bsd", f"#bsd (style |like )?{LICENSE}d?"),
    ("bsd", f"({LICENSED_UNDER}|{LICENSE} |licencia )#bsd"),
    ("isc", f"#isc {LICENSE}d?"),
    ("zlib", f"#zlib (libpng )?{LICENSE}"),
    ("postgresql", f"#postgresql {LICENSE}"),
    ("openssl", f"#openssl {LICENSE}"),
    ("unicode", f"#unicode (data files and software )?{LICENSE}"),
    ("w3c", f"#w3c (software|document) (and document )?(notice and )?{LICENSE}"),
    ("wtfpl", "#wtfpl"),
    ("beerware", "#beerware"),
    ("gpl", f"(gnu )?#{GENERAL_PUBLIC_LICENSE}"),
    ("gpl", f"(gnu |{LICENSED_UNDER}|{LICENSE} |licencia )#gpl"),
    ("gpl", f"#gpl ({LICENSE}d?|lizenz)"),
    ("gpl", "licence publique générale #gnu"),
    ("gpl", "licencia pública general (de )?#gnu"),
    ("lgpl", f"(gnu )?(lesser|library) #{GENERAL_PUBLIC_LICENSE}"),
    ("lgpl", "(gnu )?#lgpl"),
    ("agpl", f"(gnu )?#affero ({GENERAL_PUBLIC_LICENSE}|gpl)"),
    ("agpl", "(gnu )?#agpl"),
    ("gfdl", "#gfdl"),
    ("gfdl", "gnu #fdl"),
    ("mpl", f"#mozilla public {LICENSE}"),
    ("epl", f"#eclipse public {LICENSE}"),
    ("artistic", f"({LICENSED_UNDER}|perl )#artistic {LICENSE}"),
    ("sspl", "#sspl"),
    ("odbl", "#odbl"),
    ("cc0", "#cc0"),
    ("creative-commons", f"{CREATIVE_COMMONS}( {LICENSE}d?| lizenz)?"),
    ("public-domain", "(released|placed|dedicated|is) (in|into|to) the public #domain"),
    ("public-domain", "public #domain mark"),
    ("public-domain", "#gemeinfrei"),
    ("public-domain", "dans le #domaine public"),
    ("public-domain", "(de|en el) #dominio público"),
    ("reserved", "all rights (are )?#reserved"),
    ("reserved", "alle rechte #vorbehalten"),
    ("reserved", "tous droits #(réservés|reserves)"),
    ("reserved", "todos (los derechos|os direitos) #reservados"),
    ("reserved", "tutti i diritti (sono )?#riservati"),
    ("reserved", "alle rechten #voorbehouden"),
    ("reserved", "wszelkie prawa #zastrzeżone"),
)

# Notices and restrictions that do not name a license.
NOTICES = (
    ("copyright", r"#copyright (c |© )?(19|20)\d\d"),
    ("copyright", r"#© (19|20)\d\d"),
    ("copyright", "protected by (international )?#copyright"),
    ("copyright", "#urheberrechtlich geschützt"),
    ("some-rights-reserved", "some rights #reserved"),
    ("proprietary", "#proprietary and confidential"),
    ("proprietary", "confidential and #proprietary"),
    ("proprietary", "end user #(license|licence) agreement"),
    (
        "no-redistribution",
        "may not be (copied |published |broadcast |rewritten |or ){0,9}#(redistributed|republished)",
    ),
    (
        "no-redistribution",
        "#(reproduction|redistribution) (in whole or in part )?(is )?(strictly )?prohibited",
    ),
    ("no-redistribution", "without (the )?(prior|express) written #permission"),
    ("non-commercial", "for (personal (and )?)?non #commercial (use|purposes) only"),
    ("non-commercial", "for (personal (and )?)?#noncommercial (use|purposes) only"),
    ("non-commercial", "not for #commercial use"),
    ("research-only", "for (academic )?research (and educational )?#purposes only"),
    (
        "no-mining",
        "text and data #mining (rights )?(is |are )?(expressly )?(reserved|prohibited)",
    ),
    (
        "no-mining",
        "not be used (for|to) #(train|training) (ai|artificial intelligence|machine learning)",
    ),
    ("no-mining", "#(noai|noimageai)"),
)

PRIORITY_TIERS = (
    (100, NEGATIONS),
    (95, SPDX_TAGS),
    (90, LICENSE_TEXTS),
    (80, EXACT_NAMES),
    (60, FAMILY_NAMES),
    (30, NOTICES),
)

RULES = (
    *(Rule(label, pattern, 50, firm=True) for label, pattern in BASE_PHRASES),
    *(
        Rule(label, pattern, priority)
        for priority, signatures in PRIORITY_TIERS
        for label, pattern in signatures
    ),
)
