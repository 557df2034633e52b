"""Rules for detecting license names, URLs and clauses, in priority order.

Patterns match whole words in normalized text: lowercase words joined by single spaces, so
"CC BY-NC 4.0" becomes ``cc by nc 4 0``. Each table row has a label, comma-separated keywords
(every match contains at least one), and a regex pattern. Patterns support three macros:
``LICENSE`` matches either spelling, ``VERSION`` matches an optional "version" or "v" before a
number, and ``GAP`` matches up to twelve words.
"""

from typing import NamedTuple

# Rule priorities, lowest to highest. Denial rules only suppress overlapping matches.
MENTION, NAME, VERSIONED, CLAUSE, DENIAL = range(1, 6)
CONFIDENCE = {MENTION: 0.4, NAME: 0.75, VERSIONED: 0.9, CLAUSE: 1.0, DENIAL: 0.0}
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION ": "(?:version |ver |v ?)?",
    "GAP ": "(?:[^ ]+ ){0,12}?",
}


class Rule(NamedTuple):
    """A regex rule applied only to texts containing one of its keywords. Denials have no label."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def parse_rules(priority: int, table: str) -> list[Rule]:
    """Parse each table row into a rule with the given priority, expanding pattern macros."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        label = None if priority == DENIAL else label
        rules.append(
            Rule(
                label,
                tuple(keywords.split(",")),
                pattern,
                priority,
                CONFIDENCE[priority],
            )
        )
    return rules


_DENIAL_RULES = """
- under        (?:not|never|no longer) (?:LICENSEd|released|available|distributed) under (?:the terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?[^ ]+
- domain       (?:not|never|no longer) (?:yet )?in the public domain
- incompatible incompatible with (?:the )?[^ ]+
- compatible   not compatible with (?:the )?[^ ]+
- compatible   (?:a?gpl|lgpl|mit|bsd) compatible
- unlike       unlike the [^ ]+ LICENSE
- non          non proprietary
- artistic     (?:takes?|took|taken|taking|some|much|little|bit of|lot of) artistic LICENSE
"""

_CLAUSE_RULES = """
mit              granted       permission is hereby granted free of charge to any person obtaining a copy
mit              portions      permission notice shall be included in all copies or substantial portions
x11              consortium    the name of the x consortium shall not be used in advertising
bsl-1            organization  hereby granted free of charge to any person or organization obtaining a copy
ncsa             deal          to deal with the software without restriction
isc              fee           with or without fee is hereby granted provided that the above copyright
0bsd             fee           with or without fee is hereby granted the software is provided
hpnd             appear        that copyright notice and this permission notice appear in supporting
bsd              binary        redistribution and use in source and binary forms with or without
bsd              reproduce     redistributions in binary form must reproduce the above copyright notice
bsd-3-clause     endorse       neither the names? of GAP may be used to endorse or promote products
bsd-4-clause     advertising   all advertising materials mentioning features or use of this software
apache-2         asf           licensed to the apache software foundation asf under one or more
apache-2         sections      use reproduction and distribution as defined by sections 1 through 9
apache-1.1       apache        includes software developed by the apache software foundation
gpl-3            copyleft      the gnu general public LICENSE is a free copyleft LICENSE for software
gpl-3            foundation    gnu general public LICENSE as published by GAP foundation (?:either )?version 3
gpl-2            foundation    gnu general public LICENSE as published by GAP foundation (?:either )?version 2
lgpl-3           lesser        (?:gnu )?lesser general public LICENSE as published by GAP version 3
lgpl-2.1         lesser        (?:gnu )?lesser general public LICENSE as published by GAP version 2 1
lgpl-2           library       (?:gnu )?library general public LICENSE as published by GAP version 2
agpl-3           affero        (?:gnu )?affero general public LICENSE as published by GAP version 3
gfdl             invariant     with no invariant sections (?:with )?no front cover texts
mpl-2            mpl           if a copy of the mpl was not distributed with this file
mpl-1.1          mozilla       contents of this file are subject to the mozilla public LICENSE version 1 1
epl              eclipse       accompanying program is provided under the terms of this eclipse public
cddl             cddl          include this cddl header in each file
zlib             misrepresented the origin of this software must not be misrepresented
zlib             plainly       altered source versions must be plainly marked as such
unlicense        unencumbered  free and unencumbered software released into the public domain
cc0              waived        has waived all copyright and related or neighbou?ring rights
beerware         beer          you can buy me a beer in return
json             evil          the software shall be used for good not evil
openssl          openssl       includes software developed by the openssl project
postgresql       agreement     without fee and without a written agreement is hereby granted
artistic         perl          under the same terms as perl(?: 5)? itself
ofl              font          neither the font software nor any of its individual components
fsfap            royalty       are permitted in any medium without royalty provided the copyright
blessing         blessing      in place of a legal notice here is a blessing
sleepycat        accompanied   must be accompanied by information on how to obtain complete source code
proprietary      reproduced    no part of this (?:book|document|publication|work|site) may be reproduced
proprietary      prohibited    unauthori[sz]ed (?:copying|use|reproduction) GAP is (?:strictly )?prohibited
proprietary      rewritten     may not be published broadcast rewritten or redistributed
proprietary      written       may not be (?:copied|reproduced|distributed) GAP written (?:permission|consent)
"""

_VERSIONED_RULES = """
apache-2         apache        apache (?:software )?(?:LICENSE )?VERSION 2(?: 0)?
apache-2         apache        apache org licenses license 2 0
apache-2         asl,apache2   asl 2 0|apache2 LICENSE
apache-1.1       apache        apache (?:software )?LICENSE VERSION 1 1
apache-1         apache        apache (?:software )?LICENSE VERSION 1 0
mit              mit           (?:opensource org licenses?|spdx LICENSE identifier) mit
mit-0            mit           mit (?:no attribution|0 LICENSE)|spdx LICENSE identifier mit 0
agpl-3           affero        (?:gnu )?affero (?:general public LICENSE|gpl) VERSION 3(?: 0)?
agpl-3           agpl,agplv3   (?:gnu )?(?:agpl VERSION 3|agplv3)(?: 0)?
agpl-1           affero        affero general public LICENSE VERSION 1(?: 0)?
lgpl-3           lesser        (?:gnu )?lesser (?:general public LICENSE|gpl) VERSION 3(?: 0)?
lgpl-3           lgpl,lgplv3   (?:gnu )?(?:lgpl VERSION 3|lgplv3)(?: 0)?
lgpl-2.1         lesser        (?:gnu )?lesser (?:general public LICENSE|gpl) VERSION 2 1
lgpl-2.1         lgpl,lgplv2   (?:gnu )?(?:lgpl VERSION 2|lgplv2) 1
lgpl-2           library       (?:gnu )?library general public LICENSE VERSION 2(?: 0)?
lgpl-2           lgpl,lgplv2   (?:gnu )?(?:lgpl VERSION 2|lgplv2)(?: 0)?
gpl-3            general       (?:gnu )?general public LICENSE (?:gpl )?VERSION 3(?: 0)?
gpl-3            gnu           version 3 of the gnu general public LICENSE
gpl-3            gpl,gplv3     (?:gnu )?(?:gpl VERSION 3|gplv3)(?: 0)?
gpl-2            general       (?:gnu )?general public LICENSE (?:gpl )?VERSION 2(?: 0)?
gpl-2            gnu           version 2 of the gnu general public LICENSE
gpl-2            gpl,gplv2     (?:gnu )?(?:gpl VERSION 2|gplv2)(?: 0)?
gpl-1            gnu           gnu (?:general public LICENSE|gpl) VERSION 1(?: 0)?
gfdl-1.3         gnu,gfdl      (?:gnu free documentation LICENSE|gfdl) VERSION 1 3
gfdl-1.2         gnu,gfdl      (?:gnu free documentation LICENSE|gfdl) VERSION 1 2
gfdl-1.1         gnu,gfdl      (?:gnu free documentation LICENSE|gfdl) VERSION 1 1
bsd-4-clause     bsd           bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd
bsd-3-clause     bsd           bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause     bsd           (?:new|modified|revised) bsd LICENSE
bsd-3-clear      bsd           bsd 3 clause clear|clear bsd LICENSE
bsd-2-clause     bsd           bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause     bsd,freebsd   (?:simplified bsd|freebsd) LICENSE
bsd-2-patent     bsd           bsd 2 clause (?:plus )?patent
bsd-1-clause     bsd           bsd (?:1|one) clause
0bsd             0bsd,bsd      0bsd|bsd zero clause|zero clause bsd
mpl-2            mozilla,mpl   (?:mozilla public LICENSE|mpl) VERSION 2(?: 0)?
mpl-1.1          mozilla,mpl   (?:mozilla public LICENSE|mpl) VERSION 1 1
mpl-1            mozilla,mpl   (?:mozilla public LICENSE|mpl) VERSION 1 0
epl-2            eclipse,epl   (?:eclipse public LICENSE|epl) VERSION 2 0
epl-1            eclipse,epl   (?:eclipse public LICENSE|epl) VERSION 1 0
epl-1            epl           eclipse org legal epl v10
cddl-1.1         cddl          cddl VERSION 1 1
cddl-1           cddl          cddl VERSION 1 0
cpl-1            common        common public LICENSE VERSION 1 0
eupl-1.2         union,eupl    (?:european union public LICENSE|eupl) VERSION 1 2
eupl-1.1         union,eupl    (?:european union public LICENSE|eupl) VERSION 1 1
artistic-2       artistic      artistic (?:LICENSE )?VERSION 2 0
artistic-1       artistic      artistic (?:LICENSE )?VERSION 1 0
afl-3            academic,afl  (?:academic free LICENSE|afl) VERSION 3 0
afl-2.1          academic,afl  (?:academic free LICENSE|afl) VERSION 2 1
osl-3            software,osl  (?:open software LICENSE|osl) VERSION 3 0
ecl-2            educational   educational community LICENSE VERSION 2 0
bsl-1            boost         boost software LICENSE(?: VERSION 1 0)?|boost org license 1 0
busl-1.1         business,busl (?:business source LICENSE|busl) VERSION 1 1
sspl-1           server,sspl   (?:server side public LICENSE|sspl) VERSION 1(?: 0)?
elastic-2        elastic       elastic LICENSE VERSION 2(?: 0)?
ofl-1.1          font,ofl      (?:(?:sil )?open font LICENSE|ofl) VERSION 1 1
lppl-1.3         latex,lppl    (?:latex project public LICENSE|lppl) VERSION 1 3[abc]?
psf-2            python,psf    (?:python software foundation|psf) LICENSE VERSION 2(?: 0)?
php-3            php           php LICENSE VERSION 3 01?
zpl-2.1          zope,zpl      (?:zope public LICENSE|zpl) VERSION 2 1
apsl-2           apple,apsl    (?:apple public source LICENSE|apsl) VERSION 2 0
upl-1            permissive    universal permissive LICENSE(?: upl)?(?: VERSION 1 0)?
mulan-2          mulan         mulan (?:psl|permissive software LICENSE) VERSION 2
blueoak-1        oak           blue oak model LICENSE(?: VERSION 1 0 0)?
cecill-2.1       cecill        cecill (?:LICENSE )?VERSION 2 1
cecill-b         cecill        cecill b
cecill-c         cecill        cecill c
odbl-1           database,odbl (?:open database LICENSE|odbl) VERSION 1 0
odc-by           odc,commons   odc by|open data commons attribution LICENSE
pddl             dedication    (?:open data commons )?public domain dedication and LICENSE
cdla-permissive  permissive    (?:cdla|community data LICENSE agreement) permissive
cdla-sharing     sharing       (?:cdla|community data LICENSE agreement) sharing
ogl-uk-3         government    open government LICENSE VERSION 3(?: 0)?
ogl-canada       canada        open government LICENSE canada
etalab-2         ouverte       licence ouverte (?:open licence )?VERSION 2 0
dl-de-by-2       datenlizenz   datenlizenz deutschland namensnennung(?: VERSION 2 0)?
dl-de-zero-2     datenlizenz   datenlizenz deutschland zero(?: VERSION 2 0)?
cc-by-nc-nd      nc            (?:cc|creativecommons org licenses) by nc nd(?: [1-4] [05])?
cc-by-nc-sa      nc            (?:cc|creativecommons org licenses) by nc sa(?: [1-4] [05])?
cc-by-nc         nc            (?:cc|creativecommons org licenses) by nc(?: [1-4] [05])?
cc-by-nd         cc            cc by nd(?: [1-4] [05])?
cc-by-sa         cc            cc by sa(?: [1-4] [05])?
cc-by            cc            cc by (?:[1-4] [05]|LICENSE)
cc-by-nd         creativecommons creativecommons org licenses by nd
cc-by-sa         creativecommons creativecommons org licenses by sa
cc-by            creativecommons creativecommons org licenses by [1-4] [05]
cc-by-nc-nd      attribution   attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa      attribution   attribution non ?commercial share ?alike
cc-by-nc         attribution   attribution non ?commercial
cc-by-nd         attribution   attribution no ?deriv(?:s|atives|ative works)
cc-by-sa         attribution   attribution share ?alike
cc-by            attribution   attribution [1-4] [05] (?:international|unported|generic)
cc-by-nc-nd      namensnennung namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa      namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc         namensnennung namensnennung nicht ?kommerziell
cc-by-nd         namensnennung namensnennung keine bearbeitung(?:en)?
cc-by-sa         namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd      commerciale   attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa      commerciale   attribution pas d[ ’]utilisation commerciale partage dans les mêmes
cc-by-nc         commerciale   attribution pas d[ ’]utilisation commerciale
cc-by-nd         attribution   attribution pas de modification
cc-by-sa         partage       attribution partage dans les mêmes conditions
cc-by-nc-nd      atribución    atribución no ?comercial sin ?(?:obra ?derivada|derivadas)
cc-by-nc-sa      atribución    atribución no ?comercial compartir ?igual
cc-by-nc         atribución    atribución no ?comercial
cc-by-nd         atribución    atribución sin ?(?:obra ?derivada|derivadas)
cc-by-sa         atribución    atribución compartir ?igual
cc0              cc0,zero      cc0(?: 1 0)?|(?:creative commons|cc) zero
cc0              publicdomain  creativecommons org publicdomain zero
public-domain    mark          (?:public domain|creativecommons org publicdomain) mark 1 0
"""

_NAME_RULES = """
mit              mit           mit (?:style )?LICENSEd?|LICENSEd under (?:the )?mit
mit              expat         expat LICENSE
mit              lizenz,licencia mit lizenz veröffentlicht|unter der mit lizenz|licencia mit
x11              x11           x11 LICENSE
isc              isc           isc LICENSE|LICENSE (?:identifier )?isc
bsd              bsd           bsd (?:style |like )?LICENSEd?
apache           apache        apache (?:software )?LICENSEd?
agpl             affero        (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl             general       (?:gnu )?(?:lesser|library) general public LICENSE
gpl              gnu           gnu (?:general public LICENSE|public LICENSE|gpl)
gpl              publique      licence publique générale gnu
gpl              pública       licencia pública general (?:de )?gnu
gfdl             gnu           gnu (?:free documentation LICENSE|fdl)
mpl              mozilla       mozilla public LICENSE
npl              netscape      netscape public LICENSE
epl              eclipse       eclipse public LICENSE
edl              eclipse       eclipse distribution LICENSE
cddl             development   common development and distribution LICENSE
cpl              common        common public LICENSE
cpal             attribution   common public attribution LICENSE
ipl              ibm           ibm public LICENSE
eupl             union         european union public LICENSE
cecill           cecill        cecill (?:free software )?LICENSE|licence cecill
artistic         artistic      artistic LICENSE
afl              academic      academic free LICENSE
osl              software      open software LICENSE
ms-pl            microsoft     microsoft (?:public|permissive) LICENSE
ms-rl            reciprocal    microsoft reciprocal LICENSE
rpl              reciprocal    reciprocal public LICENSE
qpl              q             q public LICENSE
spl              sun           sun public LICENSE
nasa             nasa          nasa open source agreement
ncsa             ncsa          ncsa (?:open source )?LICENSE
zlib             zlib          zlib (?:libpng )?LICENSE
libpng           libpng        libpng LICENSE
curl             curl          curl LICENSE
openssl          openssl       openssl LICENSE
openldap         openldap      openldap public LICENSE
postgresql       postgresql    postgresql LICENSE
psf              python        python software foundation LICENSE
php              php           php LICENSE
ruby             ruby          ruby LICENSE
vim              vim           vim LICENSE
w3c              w3c           w3c (?:software|document)(?: notice)?(?: and document)?(?: and)? LICENSE
unicode          unicode       unicode (?:inc )?(?:LICENSE|terms of use)
icu              icu           icu LICENSE
freetype         freetype      freetype (?:project )?LICENSE
sleepycat        sleepycat     sleepycat LICENSE
lppl             latex         latex project public LICENSE
ofl              font          (?:sil )?open font LICENSE
ufl              ubuntu        ubuntu font LICENSE
unlicense        unlicense     the unlicense|unlicense org|identifier unlicense
wtfpl            wtfpl         wtfpl
beerware         beerware,ware (?:beerware|beer ware) LICENSE
hippocratic      hippocratic   hippocratic LICENSE
sspl             server        server side public LICENSE
busl             business      business source LICENSE
elastic          elastic       elastic LICENSE
fsl              functional    functional source LICENSE
commons-clause   commons       commons clause
polyform-nc      polyform      polyform non ?commercial
polyform         polyform      polyform (?:shield|strict|perimeter|small business|free trial)
openrail         openrail,rail (?:openrail|open rail) (?:m|LICENSE)
odbl             database      open database LICENSE
ogl              government    open government LICENSE
ogl-game         game          open game LICENSE
opl              publication   open publication LICENSE
free-art         art           free art LICENSE|licence art libre
cc-by            commons       creative commons (?:attribution|namensnennung|atribución)
public-domain    domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain    domain        this (?:work|file|code|text|image|software) is in the public domain
public-domain    government    work of the (?:united states|u s|us) (?:federal )?government
proprietary      proprietary   proprietary and confidential|confidential and proprietary
proprietary      agreement     end user LICENSE agreement
all-rights-reserved reserved    all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits      tous droits r[eé]serv[eé]s
all-rights-reserved derechos    todos los derechos reservados
all-rights-reserved diritti     tutti i diritti (?:sono )?riservati
all-rights-reserved direitos    todos os direitos reservados
all-rights-reserved rechten     alle rechten voorbehouden
"""

_MENTION_RULES = """
agpl             agpl          agpl
lgpl             lgpl          lgpl
gpl              gpl           gpl
gfdl             gfdl          gfdl
cddl             cddl          cddl
eupl             eupl          eupl
odbl             odbl          odbl
creative-commons commons       creative commons
creative-commons reserved      some rights reserved
public-domain    domain        public domain
public-domain    gemeinfrei    gemeinfrei
public-domain    domaine       domaine public
public-domain    dominio       dominio público
non-commercial   only          (?:non ?commercial|personal|research) (?:use|purposes) only
non-commercial   commercial    not for commercial use|commercial use is (?:prohibited|not permitted)
no-redistribution redistribute do not (?:copy or )?redistribute
no-text-mining   mining        text and data mining (?:rights )?(?:is|are) (?:prohibited|reserved)
proprietary      proprietary   proprietary (?:LICENSE|software)
copyright        copyright     copyright (?:c |© ?)?(?:19|20)[0-9]{2}
"""

RULES = (
    *parse_rules(DENIAL, _DENIAL_RULES),
    *parse_rules(CLAUSE, _CLAUSE_RULES),
    *parse_rules(VERSIONED, _VERSIONED_RULES),
    *parse_rules(NAME, _NAME_RULES),
    *parse_rules(MENTION, _MENTION_RULES),
)
