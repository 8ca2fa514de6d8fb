"""Built-in licence catalogue: full short texts, digests of long texts, notices and statements."""

from collections.abc import Iterator
from itertools import product

# Public licence texts and the standard notices recommended by their stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_NOTICE,
    "GPL-2.0-or-later": _GNU_NOTICE.format(kind="General", version=2),
    "GPL-3.0-or-later": _GNU_NOTICE.format(kind="General", version=3),
    "LGPL-3.0-or-later": _GNU_NOTICE.format(kind="Lesser General", version=3),
    "AGPL-3.0-or-later": _GNU_NOTICE.format(kind="Affero General", version=3),
    "MPL-2.0": _MOZILLA_NOTICE,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Canonical digests of full public licence texts. If a licence has two, the second covers the
# text up to "END OF TERMS AND CONDITIONS", because copies often omit the appendix.
DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "BSD-3-Clause",
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    ("CC0-1.0", "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"),
    (
        "GFDL-1.2-only",
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    (
        "GFDL-1.3-only",
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    ),
    (
        "GPL-1.0-only",
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    ),
    (
        "GPL-1.0-only",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ),
    (
        "GPL-2.0-only",
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    ),
    (
        "GPL-2.0-only",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    ),
    (
        "GPL-3.0-only",
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    ),
    (
        "GPL-3.0-only",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ),
    (
        "LGPL-2.0-only",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0-only",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1-only",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1-only",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "e674dc41ee9954c0ed158db59e09bf76e571077f12ba472c9f24ff0bda4ef152"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)

# Common licence names used in prose, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Fragments for generating statements such as "This work is licensed under the ...".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the", "a", "the terms of the")


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for known licence texts, notices and statements."""
    titles_by_id = {spdx_id: [] for spdx_id in TEXTS} | _NAMES
    for terms in _CREATIVE_COMMONS_LICENSES:
        title = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        titles_by_id[f"CC-{terms}-4.0"] = [
            f"Creative Commons {title} 4.0 International License"
        ]
    for spdx_id, titles in titles_by_id.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for fragments in product(_SUBJECTS, _VERBS, _ARTICLES, [spdx_id, *titles]):
            yield spdx_id, " ".join(fragments)
    for spdx_id, text in TEXTS.items():
        yield spdx_id, text
        for title in titles_by_id[spdx_id]:
            for heading in (title, f"The {title}", f"The {title} ({spdx_id})"):
                yield spdx_id, f"{heading}\n{text}"
