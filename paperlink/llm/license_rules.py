"""Signatures of licences, written for text of lower-case words that single spaces part.

Each line is a label, a word that a text must hold for the rule to be tried, and a regular expression.
``<v>`` stands for an optional "version" or "v", ``<l>`` for "license" in both spellings. Signs part
words too, so "Apache-2.0" reads "apache 2 0". Earlier lines come first where two rules find the same words.
"""

#: Sentences that stand in the licence itself or in its standard notice.
SENTENCES = r"""
mit              hereby         permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit              noninfringement  the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0            sublicense     to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
mit              sublicense     to use copy modify merge publish distribute sublicense and or sell copies of the software
isc              disclaims      the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
isc              hereby         permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd             hereby         permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd-4-clause     advertising    all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause     endorse        neither the name of (?:\S+ ){1,12}may be used to endorse or promote products derived from this software
bsd-3-clause     endorse        the names? of (?:\S+ ){1,12}may not be used to endorse or promote products derived from this software
bsd              binary         redistribution and use in source and binary forms with or without modification are permitted
bsd              binary         redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
apache-2.0       compliance     licensed under the apache <l> <v>2 0 the <l> you may not use this file except in compliance with the <l>
apache-2.0       grants         each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright <l>
apache-1.1       software       this product includes software developed by the apache software foundation
gpl-3.0-or-later  redistribute  you can redistribute it and or modify it under the terms of the gnu general public <l> as published by the free software foundation either version 3 of the <l> or at your option any later version
gpl-2.0-or-later  redistribute  you can redistribute it and or modify it under the terms of the gnu general public <l> as published by the free software foundation either version 2 of the <l> or at your option any later version
gpl-3.0-only     redistribute   you can redistribute it and or modify it under the terms of the gnu general public <l> (?:as published by the free software foundation )?version 3
gpl-2.0-only     redistribute   you can redistribute it and or modify it under the terms of the gnu general public <l> (?:as published by the free software foundation )?version 2
lgpl-3.0-or-later  redistribute  under the terms of the gnu lesser general public <l> as published by the free software foundation either version 3 of the <l> or at your option any later version
lgpl-2.1-or-later  redistribute  under the terms of the gnu lesser general public <l> as published by the free software foundation either version 2 1 of the <l> or at your option any later version
lgpl-2.0-or-later  redistribute  under the terms of the gnu library general public <l> as published by the free software foundation either version 2 of the <l> or at your option any later version
agpl-3.0-or-later  affero       under the terms of the gnu affero general public <l> as published by the free software foundation either version 3 of the <l> or at your option any later version
gpl              copyleft       the gnu general public <l> is a free copyleft <l> for software and other kinds of works
lgpl             permissions    this version of the gnu lesser general public <l> incorporates the terms and conditions of version 3 of the gnu general public <l>
gfdl             invariant      under the terms of the gnu free documentation <l> <v>1 [123] or any later version published by the free software foundation with no invariant sections
mpl-2.0          source         this source code form is subject to the terms of the mozilla public <l> <v>2 0
mpl-1.1          contents       the contents of this file are subject to the mozilla public <l> version 1 1
mpl-1.0          contents       the contents of this file are subject to the mozilla public <l> version 1 0
npl-1.1          netscape       the contents of this file are subject to the netscape public <l> version 1 1
epl-2.0          accompanying   this program and the accompanying materials are made available under the terms of the eclipse public <l> <v>2 0
epl-1.0          accompanying   this program and the accompanying materials are made available under the terms of the eclipse public <l> <v>1 0
cpl-1.0          accompanying   this program and the accompanying materials are made available under the terms of the common public <l> <v>1 0
cddl-1.0         development    the contents of this file are subject to the terms of the common development and distribution <l>
unlicense        unencumbered   this is free and unencumbered software released into the public domain
wtfpl            fuck           do what the fuck you want to public <l>
zlib             misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0          accompanying   permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this <l>
artistic-2.0     artistic       this <l> establishes the terms under which a given free software package may be copied modified distributed and or redistributed
artistic-1.0     artistic       the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
cc0-1.0          waived         to the extent possible under law (?:\S+ ){1,12}(?:has|have) waived all copyright and related or neighboring rights
cc-by            remix          you are free to share copy and redistribute the material in any medium or format adapt remix transform and build upon the material for any purpose even commercially
odbl-1.0         database       made available under the open database <l>
ofl-1.1          font           this font software is licensed under the sil open font <l> version 1 1
openssl          openssl        this product includes software developed by the openssl project for use in the openssl toolkit
ijg              jpeg           this software is based in part on the work of the independent jpeg group
freetype         freetype       portions of this software are copyright (?:\S+ ){0,4}the freetype project
python-2.0       python         this <l> agreement is between the python software foundation
postgresql       agreement      permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd             supporting     permission to use copy modify and distribute this software and its documentation for any purpose (?:\S+ ){0,6}is hereby granted provided that the above copyright notice appears? in all copies
x11              consortium     except as contained in this notice the name of the x consortium shall not be used in advertising
ms-pl            microsoft      this <l> governs use of the accompanying software if you use the software you accept this <l>
ncsa             illinois       developed by (?:\S+ ){0,8}university of illinois
beerware         beer           if we meet some day and you think this stuff is worth it you can buy me a beer
json             evil           the software shall be used for good not evil
proprietary      confidential   this (?:software|document|file|source code) (?:is|contains) (?:\S+ ){0,4}confidential and proprietary
proprietary      reproduced     no part of this (?:publication|book|work|document|website|site) may be reproduced (?:stored |distributed |transmitted |copied )?
"""

#: Tags that files carry, and names with a version.
VERSIONS = r"""
mit              spdx           spdx license identifier mit
apache-2.0       spdx           spdx license identifier apache 2 0
bsd-3-clause     spdx           spdx license identifier bsd 3 clause
bsd-2-clause     spdx           spdx license identifier bsd 2 clause
gpl-2.0-or-later  spdx          spdx license identifier gpl 2 0 or later
gpl-2.0-only     spdx           spdx license identifier gpl 2 0(?: only)?
gpl-3.0-or-later  spdx          spdx license identifier gpl 3 0 or later
gpl-3.0-only     spdx           spdx license identifier gpl 3 0(?: only)?
lgpl-2.1-or-later  spdx         spdx license identifier lgpl 2 1 or later
lgpl-2.1-only    spdx           spdx license identifier lgpl 2 1(?: only)?
agpl-3.0         spdx           spdx license identifier agpl 3 0(?: only| or later)?
mpl-2.0          spdx           spdx license identifier mpl 2 0
isc              spdx           spdx license identifier isc
cc0-1.0          spdx           spdx license identifier cc0 1 0
unlicense        spdx           spdx license identifier unlicense
apache-2.0       apache         (?:the )?apache (?:software )?(?:public )?<l> <v>2(?: 0)?
apache-2.0       apache         apache <v>2 0
apache-2.0       apache         (?:licensed under|released under|under) (?:the )?apache <v>2(?: 0)?
apache-1.1       apache         (?:the )?apache (?:software )?<l> <v>1 1
apache-1.0       apache         (?:the )?apache (?:software )?<l> <v>1 0
gpl-3.0-or-later  gnu           gnu general public <l> <v>3(?: 0)? or (?:\S+ ){0,3}(?:later|newer)
gpl-2.0-or-later  gnu           gnu general public <l> <v>2(?: 0)? or (?:\S+ ){0,3}(?:later|newer)
gpl-3.0          gnu            gnu general public <l> (?:gpl )?<v>3(?: 0)?
gpl-2.0          gnu            gnu general public <l> (?:gpl )?<v>2(?: 0)?
gpl-1.0          gnu            gnu general public <l> (?:gpl )?<v>1(?: 0)?
gpl-3.0          gpl            (?:gnu )?gpl <v>3(?: 0)?
gpl-2.0          gpl            (?:gnu )?gpl <v>2(?: 0)?
gpl-3.0          gplv3          gplv3
gpl-2.0          gplv2          gplv2
gpl-3.0          gpl3           gpl3
gpl-2.0          gpl2           gpl2
lgpl-3.0         gnu            gnu (?:lesser|library) general public <l> (?:lgpl )?<v>3(?: 0)?
lgpl-2.1         gnu            gnu (?:lesser|library) general public <l> (?:lgpl )?<v>2 1
lgpl-2.0         gnu            gnu (?:lesser|library) general public <l> (?:lgpl )?<v>2(?: 0)?
lgpl-3.0         lgpl           (?:gnu )?lgpl <v>3(?: 0)?
lgpl-2.1         lgpl           (?:gnu )?lgpl <v>2 1
lgpl-2.0         lgpl           (?:gnu )?lgpl <v>2(?: 0)?
lgpl-3.0         lgplv3         lgplv3
lgpl-2.1         lgplv2         lgplv2 1
agpl-3.0         affero         (?:gnu )?affero general public <l> (?:agpl )?<v>3(?: 0)?
agpl-1.0         affero         affero general public <l> <v>1(?: 0)?
agpl-3.0         agpl           (?:gnu )?agpl <v>3(?: 0)?
agpl-3.0         agplv3         agplv3
gfdl-1.3         documentation  gnu free documentation <l> <v>1 3
gfdl-1.2         documentation  gnu free documentation <l> <v>1 2
gfdl-1.1         documentation  gnu free documentation <l> <v>1 1
gfdl             gfdl           gfdl(?: <v>1 [123])?
mpl-2.0          mozilla        mozilla public <l> (?:mpl )?<v>2 0
mpl-1.1          mozilla        mozilla public <l> (?:mpl )?<v>1 1
mpl-1.0          mozilla        mozilla public <l> (?:mpl )?<v>1 0
mpl-2.0          mpl            mpl <v>2 0
mpl-1.1          mpl            mpl <v>1 1
epl-2.0          eclipse        eclipse public <l> (?:epl )?<v>2 0
epl-1.0          eclipse        eclipse public <l> (?:epl )?<v>1 0
epl-2.0          epl            epl <v>2 0
epl-1.0          epl            epl <v>1 0
edl-1.0          eclipse        eclipse distribution <l> <v>1 0
eupl-1.2         eupl           eupl <v>1 2
eupl-1.1         eupl           eupl <v>1 1
eupl             european       european union public licen[sc]e
cddl-1.1         cddl           cddl <v>1 1
cddl-1.0         cddl           cddl <v>1 0
cecill-2.1       cecill         cecill (?:free software <l> (?:agreement )?)?<v>2 1
cecill-b         cecill         cecill b
cecill-c         cecill         cecill c
bsd-4-clause     bsd            (?:4|four) clause bsd(?: <l>)?
bsd-3-clause     bsd            (?:3|three) clause bsd(?: <l>)?
bsd-2-clause     bsd            (?:2|two) clause bsd(?: <l>)?
bsd-1-clause     bsd            (?:1|one) clause bsd(?: <l>)?
0bsd             bsd            (?:0|zero) clause bsd(?: <l>)?
bsd-4-clause     bsd            bsd (?:4|four) clause(?: <l>)?
bsd-3-clause     bsd            bsd (?:3|three) clause(?: clear)?(?: <l>)?
bsd-2-clause     bsd            bsd (?:2|two) clause(?: patent)?(?: <l>)?
bsd-3-clause     bsd            (?:new|modified|revised) bsd <l>
bsd-2-clause     bsd            (?:simplified|freebsd) bsd <l>
bsd-4-clause     bsd            (?:original|old) bsd <l>
0bsd             0bsd           0bsd
cc-by-nc-nd-4.0  cc             cc by nc nd <v>4 0(?: international)?
cc-by-nc-nd-3.0  cc             cc by nc nd <v>3 0(?: \S+)?
cc-by-nc-nd      cc             cc by nc nd
cc-by-nc-sa-4.0  cc             cc by nc sa <v>4 0(?: international)?
cc-by-nc-sa-3.0  cc             cc by nc sa <v>3 0
cc-by-nc-sa-2.5  cc             cc by nc sa <v>2 5
cc-by-nc-sa      cc             cc by nc sa
cc-by-nc-4.0     cc             cc by nc <v>4 0(?: international)?
cc-by-nc-3.0     cc             cc by nc <v>3 0
cc-by-nc-2.5     cc             cc by nc <v>2 5
cc-by-nc-2.0     cc             cc by nc <v>2 0
cc-by-nc         cc             cc by nc
cc-by-nd-4.0     cc             cc by nd <v>4 0(?: international)?
cc-by-nd-3.0     cc             cc by nd <v>3 0
cc-by-nd         cc             cc by nd
cc-by-sa-4.0     cc             cc by sa <v>4 0(?: international)?
cc-by-sa-3.0     cc             cc by sa <v>3 0
cc-by-sa-2.5     cc             cc by sa <v>2 5
cc-by-sa-2.0     cc             cc by sa <v>2 0
cc-by-sa         cc             cc by sa
cc-by-4.0        cc             cc by <v>4 0(?: international)?
cc-by-3.0        cc             cc by <v>3 0
cc-by-2.5        cc             cc by <v>2 5
cc-by-2.0        cc             cc by <v>2 0
cc0-1.0          cc0            cc0(?: <v>1 0)?(?: universal)?
cc-by-nc-nd-4.0  noncommercial  creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? <v>4 0(?: international)?
cc-by-nc-nd      noncommercial  creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa-4.0  noncommercial  creative commons attribution non ?commercial share ?alike <v>4 0(?: international)?
cc-by-nc-sa-3.0  noncommercial  creative commons attribution non ?commercial share ?alike <v>3 0
cc-by-nc-sa      noncommercial  creative commons attribution non ?commercial share ?alike
cc-by-nc-4.0     noncommercial  creative commons attribution non ?commercial <v>4 0(?: international)?
cc-by-nc-3.0     noncommercial  creative commons attribution non ?commercial <v>3 0
cc-by-nc         noncommercial  creative commons attribution non ?commercial
cc-by-nc         commercial     creative commons attribution non commercial
cc-by-nd-4.0     attribution    creative commons attribution no ?deriv(?:ative)?s?(?: works)? <v>4 0(?: international)?
cc-by-nd         attribution    creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa-4.0     attribution    creative commons attribution share ?alike <v>4 0(?: international)?
cc-by-sa-3.0     attribution    creative commons attribution share ?alike <v>3 0
cc-by-sa-2.5     attribution    creative commons attribution share ?alike <v>2 5
cc-by-sa         attribution    creative commons attribution share ?alike
cc-by-4.0        attribution    creative commons attribution <v>4 0(?: international)?
cc-by-3.0        attribution    creative commons attribution <v>3 0
cc-by-2.5        attribution    creative commons attribution <v>2 5
cc-by-2.0        attribution    creative commons attribution <v>2 0
cc0-1.0          commons        creative commons (?:zero|cc0)(?: <v>1 0)?
cc-pdm-1.0       commons        creative commons public domain mark(?: 1 0)?
cc-by-nc-nd      creativecommons  creativecommons org licenses by nc nd(?: \d \d)?
cc-by-nc-sa      creativecommons  creativecommons org licenses by nc sa(?: \d \d)?
cc-by-nc         creativecommons  creativecommons org licenses by nc(?: \d \d)?
cc-by-nd         creativecommons  creativecommons org licenses by nd(?: \d \d)?
cc-by-sa         creativecommons  creativecommons org licenses by sa(?: \d \d)?
cc-by            creativecommons  creativecommons org licenses by(?: \d \d)?
cc0-1.0          creativecommons  creativecommons org publicdomain zero(?: 1 0)?
cc-pdm-1.0       creativecommons  creativecommons org publicdomain mark(?: 1 0)?
odbl-1.0         odbl           odbl(?: <v>1 0)?
odc-by-1.0       odc            odc by(?: <v>1 0)?
pddl-1.0         pddl           pddl(?: <v>1 0)?
ofl-1.1          ofl            (?:sil )?ofl(?: <v>1 1)?
ofl-1.1          sil            sil open font <l>(?: <v>1 1)?
artistic-2.0     artistic       (?:perl )?artistic <l> <v>2(?: 0)?
artistic-1.0     artistic       (?:perl )?artistic <l> <v>1(?: 0)?
bsl-1.0          boost          boost software <l>(?: <v>1 0)?
bsl-1.1          business       business source <l>(?: <v>1 1)?
sspl-1.0         sspl           sspl(?: <v>1)?
sspl-1.0         side           server side public <l>(?: <v>1)?
elastic-2.0      elastic        elastic <l>(?: <v>2(?: 0)?)?
ms-pl            microsoft      microsoft public <l>(?: ms pl)?
ms-rl            microsoft      microsoft reciprocal <l>(?: ms rl)?
osl-3.0          osl            osl <v>3 0
afl-3.0          academic       academic free <l>(?: <v>3 0)?
osl-3.0          open           open software <l> <v>3 0
zpl-2.1          zope           zope public <l>(?: <v>2 1)?
php-3.01         php            php <l>(?: <v>3 01)?
ogl-uk-3.0       government     open government licen[sc]e(?: <v>3 0)?
etalab-2.0       etalab         (?:licence ouverte )?etalab(?: <v>2 0)?
openrail-m       openrail       (?:creativeml |bigscience )?openrail m?
"""

#: Names alone.
NAMES = r"""
apache           apache         apache (?:software )?<l>
gpl              gnu            gnu general public <l>
gpl              gnu            gnu gpl
gpl              gpl            gpl(?: <l>)?
lgpl             lesser         (?:gnu )?lesser general public <l>
lgpl             lgpl           lgpl(?: <l>)?
agpl             affero         (?:gnu )?affero general public <l>
agpl             agpl           agpl(?: <l>)?
gfdl             documentation  (?:gnu )?free documentation <l>
mit              mit            (?:the )?mit x11 <l>
mit              mit            (?:the )?mit <l>
mit              mit            <l> mit
mit              expat          expat <l>
mit              opensource     opensource org licen[sc]es mit(?: license)?
apache-2.0       apache         apache org licenses license 2 0
gpl              gnu            gnu org licenses gpl
lgpl             gnu            gnu org licenses lgpl
agpl             gnu            gnu org licenses agpl
mpl-2.0          mozilla        mozilla org mpl 2 0
bsd              bsd            bsd (?:style |like )?<l>
bsd              opensource     opensource org licen[sc]es bsd \S+ clause
isc              isc            (?:the )?isc <l>
zlib             zlib           zlib(?: libpng)? <l>
x11              x11            x11 <l>
mpl              mozilla        mozilla public <l>
epl              eclipse        eclipse public <l>
cpl-1.0          common         common public <l>
cddl             cddl           cddl
cddl             distribution   common development and distribution <l>
cecill           cecill         cecill
artistic         artistic       artistic <l>
unlicense        unlicense      (?:the )?unlicense
wtfpl            wtfpl          wtfpl
beerware         beerware       beerware(?: <l>)?
ncsa             ncsa           (?:university of illinois )?ncsa (?:open source )?<l>
openssl          openssl        openssl <l>
postgresql       postgresql     postgresql <l>
python-2.0       psf            psf <l>
python-2.0       python         python software foundation <l>
ruby             ruby           ruby <l>
vim              vim            vim <l>
libpng           libpng         libpng <l>
curl             curl           curl <l>
unicode          unicode        unicode(?: inc)? <l> agreement
w3c              w3c            w3c (?:software )?(?:notice and )?<l>
ipl-1.0          ibm            ibm public <l>
apsl-2.0         apple          apple public source <l>
qpl-1.0          qpl            (?:the )?q public <l>
odbl-1.0         database       open (?:data commons )?open database <l>
odbl-1.0         database       open database <l>
odc-by-1.0       commons        open data commons attribution <l>
pddl-1.0         commons        open data commons public domain dedication
cc               commons        creative commons <l>
cc-by            attribution    creative commons attribution(?: <l>)?
public-domain    domain         (?:is|are|released|placed|dedicated) (?:in|into|to) the public domain
public-domain    domain         public domain dedication
llama            llama          llama \d (?:\d )?community <l>
proprietary      reserved       all rights reserved
"""

#: Grants under a licence that has no rule of its own.
HINTS = r"""
other            licensed       licensed under (?:the |a |an )?(?:\S+ ){0,5}<l>(?: <v>\d+(?: \d+)*)?
other            terms          under the terms of (?:the |a |an |this )?(?:\S+ ){0,5}<l>(?: <v>\d+(?: \d+)*)?
other            distributed    distributed under (?:the |a |an )?(?:\S+ ){0,5}<l>(?: <v>\d+(?: \d+)*)?
other            file           see (?:the )?(?:file )?<l>(?: txt| md)?(?: file)? for (?:\S+ ){0,3}(?:details|information|terms)
"""
