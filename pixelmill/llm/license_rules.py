"""License detection rules, in order of precedence.

Patterns match normalized text (lowercase, single-spaced words): `Apache-2.0` becomes `apache 2 0`.
Each line in the rule tables below has a label, the `+`-separated keywords used to prefilter texts,
and a regex pattern. `license` in a pattern also matches `licence`. The label `-` marks a denial
rule, which only suppresses overlapping detections.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """The type of evidence a rule detects. The value is its confidence as a percentage."""

    DENIAL = 100
    TAG = 99
    BODY = 95
    NOTICE = 90
    NAME = 75
    HINT = 40


@dataclass(frozen=True)
class Rule:
    """A whole-word regex rule. Every match must contain all of the rule's keywords."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


# Canonical spellings of three common licenses, which reports count per occurrence.
CORE_RULES = (
    Rule("mit", Priority.NOTICE, ("mit", "license"), "under the mit license"),
    Rule("apache-2", Priority.NAME, ("apache", "license"), "apache license version 2"),
    Rule("cc-by-nc", Priority.NAME, ("cc", "nc"), "cc by nc"),
)

_DENIAL_RULES = """
- licensed+under (?:not|never|no longer) licensed under(?: the)?(?: [^ ]+){1,2}
- released+under (?:not|never|no longer) released under(?: the)?(?: [^ ]+){1,2}
- distributed+under (?:not|never|no longer) distributed under(?: the)?(?: [^ ]+){1,2}
- available+under (?:not|no longer) available under(?: the)?(?: [^ ]+){1,2}
- covered+not not covered by the(?: [^ ]+){1,2}
- domain+not not(?: yet)? in the public domain
"""

# Short, distinctive phrases from license bodies.
_BODY_RULES = """
mit hereby+obtaining permission is hereby granted free of charge to any person obtaining a copy of this software
mit substantial+portions this permission notice shall be included in all copies or substantial portions of the software
x11 consortium+advertising the name of the x consortium shall not be used in advertising
isc hereby+fee for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd hereby+fee for any purpose with or without fee is hereby granted the software is provided as is
bsd redistribution+binary redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause endorse+promote may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause advertising+mentioning all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear patent+party no express or implied licenses to any party s patent rights are granted by this license
apache-1.1 apache+acknowledgment following acknowledgment this product includes software developed by the apache software foundation
apache-2 reproduction+definitions terms and conditions for use reproduction and distribution 1 definitions
apache-2 reproduction+sections license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9
gpl-1 gnu+1989 gnu general public license version 1 february 1989
gpl-2 gnu+1991 gnu general public license version 2 june 1991
gpl-3 gnu+2007 gnu general public license version 3 29 june 2007
gpl-3 gnu+copyleft the gnu general public license is a free copyleft license for software
lgpl-2 gnu+1991 gnu library general public license version 2 june 1991
lgpl-2.1 lesser+1999 gnu lesser general public license version 2 1 february 1999
lgpl-3 lesser+incorporates lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
agpl-3 affero+copyleft the gnu affero general public license is a free copyleft license
agpl-3 remote+interaction remote network interaction use with the gnu general public license
gfdl invariant+sections with no invariant sections no front cover texts and no back cover texts
gfdl textbook+manual the purpose of this license is to make a manual textbook or other
mpl-1.1 mozilla+contents the contents of this file are subject to the mozilla public license version 1 1
mpl-2 mozilla+form this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2 incompatible+secondary this source code form is incompatible with secondary licenses
epl eclipse+accompanying the accompanying program is provided under the terms of this eclipse public license
cpl-1 common+accompanying the accompanying program is provided under the terms of this common public license
cddl development+contents the contents of this file are subject to the terms of the common development and distribution license
unlicense unencumbered this is free and unencumbered software released into the public domain
cc0 waived+neighboring has waived all copyright and related or neighboring rights
cc0 deed+dedicated the person who associated a work with this deed has dedicated the work to the public domain
zlib misrepresented+origin the origin of this software must not be misrepresented
zlib altered+plainly altered source versions must be plainly marked as such
boost-1 hereby+organization permission is hereby granted free of charge to any person or organization obtaining a copy
ncsa deal+restriction to deal with the software without restriction
postgresql hereby+agreement for any purpose without fee and without a written agreement is hereby granted
curl hereby+fee permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
hpnd supporting+documentation both that copyright notice and this permission notice appear in supporting documentation
openssl openssl+toolkit this product includes software developed by the openssl project for use in the openssl toolkit
php-3 php+freely this product includes php software freely available from
python-2 psf+agreement this license agreement is between the python software foundation psf
artistic-1 package+intent the intent of this document is to state the conditions under which a package may be copied
artistic-2 package+establishes this license establishes the terms under which a given free software package may be copied
ofl-1.1 font+components neither the font software nor any of its individual components
ms-pl governs+accompanying this license governs use of the accompanying software
beerware beer+stuff you think this stuff is worth it you can buy me a beer in return
json evil+good the software shall be used for good not evil
fsfap royalty+medium copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful unlimited+foundation the free software foundation gives unlimited permission to copy
sqlite-blessing blessing+notice in place of a legal notice here is a blessing
eupl eupl+commission approved by the european commission subsequent versions of the eupl
busl-1.1 licensor+additional the licensor may make an additional use grant
elastic-2 hosted+managed you may not provide the software to third parties as a hosted or managed service
commons-clause grant+sell the license does not grant to you the right to sell the software
proprietary unauthorized+medium unauthorized copying of this file via any medium is strictly prohibited
proprietary retrieval+reproduced no part of this (?:publication|book|work|document) may be reproduced stored in a retrieval system
"""

_NOTICE_RULES = """
mit mit+terms under the terms of the mit license
mit mit+governed governed by (?:an?|the) mit(?: style)? license
mit mit+lizenz unter der mit lizenz
mit mit+sous sous(?: la)? license mit
mit mit+licencia bajo(?: la)? licencia mit
bsd bsd+governed governed by (?:a|the) bsd(?: style)? license
apache-2 apache+under under(?: the terms of)? the apache license(?: version| v)? v?2(?: 0)?
apache-2 apache+org apache org licenses license 2 0
gpl-2 foundation+either gnu general public license as published by the free software foundation either version 2
gpl-3 foundation+either gnu general public license as published by the free software foundation either version 3
gpl-2 foundation+published gnu general public license version 2 as published by the free software foundation
gpl-3 foundation+published gnu general public license version 3 as published by the free software foundation
lgpl-2 foundation+library gnu library general public license as published by the free software foundation either version 2
lgpl-2.1 foundation+lesser gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3 foundation+lesser gnu lesser general public license as published by the free software foundation either version 3
agpl-3 foundation+affero gnu affero general public license as published by the free software foundation either version 3
gpl-2 gnu+org gnu org licenses(?: old licenses)? gpl 2 0
gpl-3 gnu+org gnu org licenses gpl 3 0
lgpl-2.1 gnu+org gnu org licenses(?: old licenses)? lgpl 2 1
lgpl-3 gnu+org gnu org licenses lgpl 3 0
agpl-3 gnu+org gnu org licenses agpl(?: 3 0)?
gfdl gnu+org gnu org (?:licenses|copyleft) fdl
mit opensource+mit opensource org licenses? mit
isc opensource+isc opensource org licenses? isc
bsd-2-clause opensource+bsd opensource org licenses? bsd 2 clause
bsd-3-clause opensource+bsd opensource org licenses? bsd 3 clause
mpl-2 mozilla+org mozilla org(?: en us)? mpl 2 0
epl-1 eclipse+org eclipse org legal epl v10
epl-2 eclipse+org eclipse org legal epl (?:2 0|v20)
boost-1 boost+org boost org license 1 0 txt
unlicense unlicense+org unlicense org
ofl-1.1 sil+org scripts sil org ofl
odbl-1 opendatacommons opendatacommons org licenses odbl
odc-by-1 opendatacommons opendatacommons org licenses by
pddl-1 opendatacommons opendatacommons org licenses pddl
cc0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
cc-by creativecommons creativecommons org licenses by
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd creativecommons creativecommons org licenses by (?:nc nd|nd nc)
public-domain domain+public (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain+public this (?:work|file|software|code|image|text) is in the public domain
proprietary proprietary+confidential (?:proprietary and confidential|confidential and proprietary)
proprietary reproduced+permission may not be reproduced(?: [^ ]+){0,12} without(?: the)?(?: express| prior)?(?: written)? permission
"""

_NAME_RULES = """
mit mit (?:mit licensed?|license mit)
mit expat expat license
mit-0 mit+attribution mit no attribution(?: license)?
x11 x11 (?:mit )?x11 license
isc isc isc license
0bsd 0bsd 0bsd
0bsd bsd+zero (?:bsd zero clause|zero clause bsd)(?: license)?
bsd-2-clause bsd+clause (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: license)?
bsd-2-clause bsd+simplified simplified bsd license
bsd-2-clause freebsd freebsd license
bsd-3-clause bsd+clause (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?
bsd-3-clause bsd (?:new|modified|revised) bsd license
bsd-3-clause-clear bsd+clear (?:clear bsd license|bsd 3 clause clear(?: license)?)
bsd-4-clause bsd+clause (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: license)?
bsd-4-clause bsd+original original bsd license
apache-1 apache apache(?: software)?(?: license)?(?: version| v)? v?1 0
apache-1.1 apache apache(?: software)? license(?: version| v)? v?1 1
apache-2 apache apache(?: software)? license(?: version| v)? v?2(?: 0)?
apache-2 apache (?:apache v?2(?: 0)? licensed?|license apache v?2(?: 0)?)
apache-2 apache+lizenz apache lizenz(?: version)? 2(?: 0)?
gpl-1 general+public (?:gnu )?general public license(?: version| v)? v?1
gpl-2 general+public (?:gnu )?general public license(?: gpl)?(?: version| v)? v?2
gpl-3 general+public (?:gnu )?general public license(?: gpl)?(?: version| v)? v?3
gpl-2 gnu+version version 2 of the gnu general public license
gpl-3 gnu+version version 3 of the gnu general public license
gpl-2 gpl (?:gnu )?gpl(?: version| v)? v?2
gpl-3 gpl (?:gnu )?gpl(?: version| v)? v?3
gpl-2 gplv2 gplv2
gpl-3 gplv3 gplv3
lgpl-2 library+general (?:gnu )?library general public license(?: version| v)? v?2
lgpl-2.1 lesser (?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? v?2(?: 1)?
lgpl-3 lesser (?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? v?3
lgpl-2.1 lgpl (?:gnu )?lgpl(?: version| v)? v?2 1
lgpl-3 lgpl (?:gnu )?lgpl(?: version| v)? v?3
lgpl-2.1 lgplv2 lgplv2 1
lgpl-3 lgplv3 lgplv3
agpl-1 affero affero general public license(?: version| v)? v?1
agpl-3 affero (?:gnu )?affero general public license(?: agpl)?(?: version| v)? v?3
agpl-3 agpl (?:gnu )?agpl(?: version| v)? v?3
agpl-3 agplv3 agplv3
gfdl-1.2 gnu+documentation gnu free documentation license(?: version| v)? v?1 2
gfdl-1.3 gnu+documentation gnu free documentation license(?: version| v)? v?1 3
classpath-exception classpath classpath exception
gcc-exception gcc gcc runtime library exception
llvm-exception llvm with llvm exceptions?
mpl-1.1 mozilla mozilla public license(?: version| v)? v?1 1
mpl-2 mozilla mozilla public license(?: version| v)? v?2
mpl-1.1 mpl mpl v?1 1
mpl-2 mpl mpl v?2 0
epl-1 eclipse eclipse public license(?: version| v)? v?1
epl-2 eclipse eclipse public license(?: version| v)? v?2
edl-1 eclipse eclipse distribution license
cddl-1 cddl cddl(?: version| v)? v?1 0
cddl-1.1 cddl cddl(?: version| v)? v?1 1
cpl-1 common+public common public license(?: version| v)? v?1
cpal-1 common+attribution common public attribution license
eupl-1.1 eupl eupl(?: version| v)? v?1 1
eupl-1.2 eupl eupl(?: version| v)? v?1 2
cecill-2 cecill cecill(?: license)?(?: version| v)? v?2
cecill-b cecill cecill b
cecill-c cecill cecill c
osl-3 open+software open software license(?: version| v)? v?3
afl-3 academic academic free license(?: version| v)? v?3
ecl-2 educational educational community license(?: version| v)? v?2
artistic-1 artistic artistic license(?: version| v)? v?1
artistic-2 artistic artistic license(?: version| v)? v?2
perl perl+terms same terms as perl(?: 5)? itself
ruby ruby+terms same terms as ruby
boost-1 boost boost software license
zlib zlib zlib(?: libpng)? license
libpng libpng libpng license
ncsa ncsa ncsa open source license
postgresql postgresql postgresql license
openssl openssl openssl license
php-3 php php license(?: version| v)? v?3
python-2 python+foundation python software foundation license
python-2 psf psf license
zpl zope zope public license
lppl latex latex project public license
vim vim vim license
w3c w3c w3c software(?: and document)?(?: notice and)? license
unicode unicode unicode(?: inc)? license(?: agreement| v3)
upl-1 universal+permissive universal permissive license
ms-pl microsoft microsoft public license
ms-rl microsoft microsoft reciprocal license
apsl apple+source apple public source license
ipl-1 ibm ibm public license
npl netscape netscape public license
nasa-1.3 nasa nasa open source agreement
sleepycat sleepycat sleepycat(?: public)? license
mulanpsl-2 mulan mulan (?:psl|permissive software license)(?: version)? v?2
blueoak-1 oak+model blue oak model license
unlicense unlicense the unlicense
wtfpl wtfpl wtfpl
beerware beerware beerware license
beerware beer+ware beer ware license
ofl-1.1 font+open (?:sil )?open font license
ufl-1 ubuntu+font ubuntu font license
sspl-1 server+side server side public license
busl-1.1 business+source business source license
elastic-2 elastic elastic license(?: version| v)? v?2
fsl-1.1 functional+source functional source license
commons-clause commons+clause commons clause
polyform-noncommercial polyform polyform noncommercial
polyform-shield polyform polyform shield
polyform-small-business polyform polyform small business
hippocratic hippocratic hippocratic license
openrail openrail openrail
openrail rail+open open rail m
odbl-1 database+open open database license
odbl-1 odbl odbl
odc-by-1 commons+data open data commons attribution license
odc-by-1 odc odc by
pddl-1 dedication public domain dedication and license
cdla-permissive community+permissive community data license agreement permissive
cdla-sharing community+sharing community data license agreement sharing
ogl government+open open government license
etalab-2 ouverte license ouverte
dl-de-by-2 datenlizenz datenlizenz deutschland namensnennung
dl-de-zero-2 datenlizenz datenlizenz deutschland zero
free-art art+free free art license
cc0 cc0 cc0
cc0 commons+zero creative commons zero
public-domain domain+mark public domain mark
cc-by cc cc by
cc-by-sa cc+sa cc by sa
cc-by-nd cc+nd cc by nd
cc-by-nc-sa cc+nc cc by nc sa
cc-by-nc-nd cc+nc cc by (?:nc nd|nd nc)
cc-by commons+attribution creative commons attribution
cc-by-sa attribution (?:creative commons )?attribution share ?alike
cc-by-nd attribution (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc attribution (?:creative commons )?attribution non ?commercial
cc-by-nc-sa attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by namensnennung creative commons namensnennung
cc-by-sa namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa partage (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc commerciale (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by atribución creative commons atribución
cc-by-sa atribución (?:creative commons )?atribución compartir ?igual
cc-by-nc atribución (?:creative commons )?atribución no ?comercial
"""

_HINT_RULES = """
apache apache apache(?: software)? license
bsd bsd bsd(?: style| like)? licensed?
gpl general+public (?:gnu )?general public license
gpl gpl (?:gnu gpl|gpl licensed?|under the gpl)
lgpl general+public (?:gnu )?(?:lesser|library) general public license
lgpl lgpl lgpl
agpl affero (?:gnu )?affero general public license
agpl agpl agpl
gfdl gnu+documentation gnu free documentation license
gfdl gfdl gfdl
mpl mozilla mozilla public license
epl eclipse eclipse public license
cddl development+distribution common development and distribution license
eupl european+union european union public license
creative-commons commons+creative creative commons
non-commercial commercial+only for non commercial (?:use|purposes) only
non-commercial research+only for research (?:use|purposes) only
non-commercial personal+only for personal use only
all-rights-reserved reserved all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved réservés tous droits réservés
all-rights-reserved reservados todos los derechos reservados
all-rights-reserved reservados todos os direitos reservados
all-rights-reserved riservati tutti i diritti(?: sono)? riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
unknown licensed+under licensed under (?:the|an?)(?: [^ ]+){1,5}? license
unknown spdx spdx license identifier [^ ]+
"""

# Identifiers from the SPDX license list that are recognised in `SPDX-License-Identifier` tags.
_SPDX_IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause
BSD-3-Clause-Clear BSD-4-Clause BUSL-1.1 CC-BY CC-BY-NC CC-BY-NC-ND CC-BY-NC-SA CC-BY-ND CC-BY-SA CC0
CDDL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MIT-0
MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 OFL-1.1 OSL-3.0 PostgreSQL SSPL-1.0 Unlicense UPL-1.0 WTFPL Zlib
"""


def _parse_rules(rule_table: str, priority: Priority) -> Iterator[Rule]:
    for line in rule_table.strip().splitlines():
        label, keywords, pattern = line.split(" ", 2)
        expanded_pattern = re.sub(r"(?<!un)license(?!d )", "licen[cs]e", pattern)
        label = None if label == "-" else label
        yield Rule(label, priority, tuple(keywords.split("+")), expanded_pattern)


def _build_spdx_rules() -> Iterator[Rule]:
    for identifier in _SPDX_IDENTIFIERS.lower().split():
        words = re.split("[-.]", identifier)
        pattern = f"spdx license identifier {' '.join(words)}"
        yield Rule(
            identifier.removesuffix(".0"), Priority.TAG, ("spdx", words[0]), pattern
        )


RULES = (
    *CORE_RULES,
    *_parse_rules(_DENIAL_RULES, Priority.DENIAL),
    *_build_spdx_rules(),
    *_parse_rules(_BODY_RULES, Priority.BODY),
    *_parse_rules(_NOTICE_RULES, Priority.NOTICE),
    *_parse_rules(_NAME_RULES, Priority.NAME),
    *_parse_rules(_HINT_RULES, Priority.HINT),
)
