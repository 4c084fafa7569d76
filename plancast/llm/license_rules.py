"""Signature rules of the license scan, most specific first.

Each line reads ``label | keyword | regex``. A regex sees a text as lower-case
words joined by single spaces ("version 2.0" is "version 2 0") and matches
whole words only; it is tried only where its keyword occurs, so the keyword must
stand in every text that the regex matches. Sections set the priority of the
rules below them.
"""

SECTIONS = {
    # priority: rules
    4: r"""
apache-2.0 | spdx | spdx license identifier apache 2 0
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
0bsd | spdx | spdx license identifier 0bsd
isc | spdx | spdx license identifier isc
gpl-2.0-only | spdx | spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 or later
gpl-3.0-only | spdx | spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 or later
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
mpl-2.0 | spdx | spdx license identifier mpl 2 0
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
cddl-1.0 | spdx | spdx license identifier cddl 1 [01]
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-4.0 | spdx | spdx license identifier cc by 4 0
cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
cc-by-nc-4.0 | spdx | spdx license identifier cc by nc 4 0
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
zlib | spdx | spdx license identifier zlib
bsl-1.0 | spdx | spdx license identifier bsl 1 0
artistic-2.0 | spdx | spdx license identifier artistic 2 0
ncsa | spdx | spdx license identifier ncsa
postgresql | spdx | spdx license identifier postgresql
python-2.0 | spdx | spdx license identifier (?:python|psf) 2 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
eupl-1.2 | spdx | spdx license identifier eupl 1 [12]
ms-pl | spdx | spdx license identifier ms pl
busl-1.1 | spdx | spdx license identifier busl 1 1
upl-1.0 | spdx | spdx license identifier upl 1 0
""",
    3: r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit | copyright notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | noninfringement | provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
isc | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
isc | disclaims all | the author disclaims all warranties with regard to this software including all implied warranties
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistributions | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause | endorse | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd | software is provided | this software is provided by the (?:copyright holders and contributors|regents and contributors|author) as is
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0 | unless required | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1 | apache | this product includes software developed by the apache (?:software foundation|group)
gpl-2.0-or-later | general public | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | general public | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only | general public | gnu general public license version 2 as published by the free software foundation
gpl-3.0-only | general public | gnu general public license version 3 as published by the free software foundation
gpl | general public | you should have received a copy of the gnu general public license
lgpl-2.1 | lesser general | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0 | lesser general | gnu lesser general public license as published by the free software foundation either version 3
lgpl | lesser general | you should have received a copy of the gnu lesser general public license
lgpl-2.0 | library general | gnu library general public license as published by the free software foundation
agpl-3.0 | affero | gnu affero general public license as published by the free software foundation either version 3
agpl | affero | you should have received a copy of the gnu affero general public license
gfdl | free documentation | permission is granted to copy distribute and(?: or)? modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0 | eclipse | made available under the terms of the eclipse public license 2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license v1 0
cddl | common development | the contents of this file are subject to the terms of the common development and distribution license
unlicense | public domain | this is free and unencumbered software released into the public domain
cc0-1.0 | neighboring rights | (?:has|have) waived all copyright and related or neighboring rights
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | public domain | this (?:work|file|code|software) is in the public domain
wtfpl | what the | you just do what the fuck you want to
zlib | altered source | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | freely | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
bsl-1.0 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
ncsa | redistributions | redistributions of source code must retain .{1,160}? neither the names of .{1,160}? nor the names of its contributors
postgresql | without a written | without fee and without a written agreement is hereby granted
ofl-1.1 | font software | this font software is licensed under the sil open font license version 1 1
json | good not evil | the software shall be used for good not evil
beerware | beer | you can buy me a beer in return
openssl | openssl | this product includes software developed by the openssl project
php | php | this product includes php software freely available from
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
vim | vim | there are no restrictions on distributing unmodified copies of vim
cc-by-sa | sharealike | this work is licensed under (?:a|the) creative commons attribution sharealike
cc-by-nc | noncommercial | this work is licensed under (?:a|the) creative commons attribution noncommercial
cc-by-nd | noderiv | this work is licensed under (?:a|the) creative commons attribution noderiv(?:atives|s)
cc-by | creative commons | this work is licensed under (?:a|the) creative commons attribution(?! (?:sharealike|non|noder))
busl-1.1 | business source | licensed under the business source license
elastic-2.0 | managed service | you may not provide the software to third parties as a hosted or managed service
sspl-1.0 | server side | licensed under the server side public license
commons-clause | right to sell | the license does not grant to you the right to sell the software
proprietary | all rights | copyright .{0,80}?all rights reserved
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized (?:copying|use|distribution|reproduction) .{0,80}?(?:strictly )?prohibited
""",
    2: r"""
apache-2.0 | apache | apache (?:software )?license (?:version |v )?(?:2 0|2|v2)
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache-2.0 | apache | www apache org licenses license 2 0
apache-2.0 | asl | asl 2 0
mit-0 | attribution | mit no attribution(?: license)?
mit | mit | (?:the )?mit x11 license
mit | mit | opensource org licenses mit(?: license)?
mit | expat | expat license
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license
bsd-4-clause | bsd | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd) license
0bsd | bsd | (?:zero clause bsd|bsd zero clause|0 clause bsd|0bsd) license
bsd-3-clause | bsd | opensource org licenses bsd 3 clause
bsd-2-clause | bsd | opensource org licenses bsd 2 clause
gpl-1.0 | general public | gnu general public license (?:version |v )?(?:1|v1)(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public license (?:version |v )?(?:2|v2)(?: 0)?
gpl-3.0 | general public | (?:gnu )?general public license (?:version |v )?(?:3|v3)(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v )?(?:2|v2)(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v )?(?:3|v3)(?: 0)?
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
gpl | gnu org | www gnu org licenses gpl
lgpl-2.1 | lesser general | (?:gnu )?lesser general public license (?:version |v )?2 1
lgpl-3.0 | lesser general | (?:gnu )?lesser general public license (?:version |v )?(?:3|v3)(?: 0)?
lgpl-2.0 | library general | (?:gnu )?library general public license(?: (?:version |v )?2(?: 0)?)?
lgpl-2.1 | lgpl | lgpl (?:version |v )?2 1
lgpl-3.0 | lgpl | lgpl (?:version |v )?(?:3|v3)(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license (?:version |v )?(?:3|v3)(?: 0)?
agpl-3.0 | agpl | agpl (?:version |v )?(?:3|v3)(?: 0)?
gfdl-1.2 | free documentation | gnu free documentation license (?:version )?1 2
gfdl-1.3 | free documentation | gnu free documentation license (?:version )?1 3
mpl-1.0 | mozilla | mozilla public license (?:version |v )?1 0
mpl-1.1 | mozilla | mozilla public license (?:version |v )?1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v )?2 0
mpl-2.0 | mozilla | mozilla org mpl 2 0
epl-1.0 | eclipse | eclipse public license (?:version |v )?(?:1 0|v1 0)
epl-2.0 | eclipse | eclipse public license (?:version |v )?(?:2 0|v2 0)
cddl-1.0 | common development | common development and distribution license (?:cddl )?(?:version |v )?1 0
cddl-1.1 | common development | common development and distribution license (?:cddl )?(?:version |v )?1 1
cpl-1.0 | common public | common public license(?: (?:version |v )?1 0)?
ipl-1.0 | ibm | ibm public license(?: (?:version |v )?1 0)?
artistic-1.0 | artistic | artistic license (?:version )?1 0
artistic-2.0 | artistic | artistic license (?:version )?2 0
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by-1.0 | creative commons | creative commons attribution 1 0
cc-by-2.0 | creative commons | creative commons attribution 2 0
cc-by-2.5 | creative commons | creative commons attribution 2 5
cc-by-3.0 | creative commons | creative commons attribution 3 0
cc-by-4.0 | creative commons | creative commons attribution 4 0
cc-by-sa-2.0 | sharealike | creative commons attribution sharealike 2 0
cc-by-sa-2.5 | sharealike | creative commons attribution sharealike 2 5
cc-by-sa-3.0 | sharealike | creative commons attribution sharealike 3 0
cc-by-sa-4.0 | sharealike | creative commons attribution sharealike 4 0
cc-by-nc-3.0 | noncommercial | creative commons attribution noncommercial 3 0
cc-by-nc-4.0 | noncommercial | creative commons attribution noncommercial 4 0
cc-by-nc-sa-3.0 | noncommercial | creative commons attribution noncommercial sharealike 3 0
cc-by-nc-sa-4.0 | noncommercial | creative commons attribution noncommercial sharealike 4 0
cc-by-nc-nd-4.0 | noncommercial | creative commons attribution noncommercial noderivatives 4 0
cc-by-nd-4.0 | noderivatives | creative commons attribution noderivatives 4 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
odbl-1.0 | open database | open (?:data commons )?open database license|open database license
odc-by-1.0 | open data | open data commons attribution license
pddl-1.0 | public domain | public domain dedication and license
ogl-3.0 | open government | open government license(?: v3 0)?
ofl-1.1 | open font | (?:sil )?open font license(?: (?:version )?1 1)?
eupl-1.1 | european union | european union public license (?:version |v )?1 1
eupl-1.2 | european union | european union public license(?: (?:version |v )?1 2)?
cecill-2.1 | cecill | cecill(?: (?:free software )?license)?(?: (?:version |v )?2 1)?
afl-3.0 | academic free | academic free license(?: (?:version |v )?3 0)?
osl-3.0 | open software | open software license(?: (?:version |v )?3 0)?
ecl-2.0 | educational community | educational community license(?: (?:version |v )?2 0)?
rpl-1.5 | reciprocal public | reciprocal public license(?: 1 5)?
ms-rl | microsoft | microsoft reciprocal license
ms-pl | microsoft | microsoft public license
mulan-2.0 | mulan | mulan (?:permissive software|psl) ?(?:license)?(?: v2)?
upl-1.0 | universal permissive | universal permissive license(?: (?:version |v )?1 0)?
busl-1.1 | business source | business source license(?: (?:version )?1 1)?
sspl-1.0 | server side | server side public license(?: (?:version |v )?1)?
elastic-2.0 | elastic | elastic license(?: (?:version )?2 0)?
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: license)?
llama | llama | llama (?:2 |3 )?community license(?: agreement)?
""",
    1: r"""
isc | isc | isc license
zlib | zlib | zlib(?: libpng)? license
bsl-1.0 | boost | boost software license(?: (?:version )?1 0)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
ncsa | illinois | university of illinois (?:ncsa )?open source license
postgresql | postgresql | postgresql license
python-2.0 | python | python (?:software foundation )?license(?: (?:version )?2)?
php-3.01 | php | php license(?: (?:version )?3 01?)?
ruby | ruby | ruby license
openssl | openssl | openssl license
openldap | openldap | openldap public license
sleepycat | sleepycat | sleepycat license
w3c | w3c | w3c (?:software notice and )?license
bsd | bsd | bsd(?: style)? licen[cs]e
lgpl | lesser general | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl
agpl | affero | (?:gnu )?affero general public license
gfdl | free documentation | (?:gnu )?free documentation license
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
cddl | cddl | cddl
artistic | artistic | (?:perl |clarified )?artistic license
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-nc | noncommercial | creative commons attribution noncommercial
cc-by | creative commons | creative commons attribution(?: license)?
creative-commons | creative commons | creative commons license
jquery | jquery | jquery license
npl-1.1 | netscape | netscape public license
qpl-1.0 | q public | q public license
sunpro | sunpro | sunpro license
watcom | watcom | sybase open watcom public license
intel | intel | intel open source license
nasa-1.3 | nasa | nasa open source agreement
lppl-1.3 | latex project | latex project public license
apsl-2.0 | apple | apple public source license
zpl-2.1 | zope | zope public license
permissive | permissive | permissive (?:open source )?license
copyleft | copyleft | (?:strong |weak )?copyleft license
open-source | open source | open source license
shareware | shareware | shareware(?: license)?
freeware | freeware | freeware(?: license)?
eula | end user | end user licen[cs]e agreement
""",
}
