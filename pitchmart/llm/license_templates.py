"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Aliases used in one-line notices, in addition to the SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["Creative Commons Zero 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "Unlicense": [],
}
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
)

# The operative clauses of each license, or its standard file header.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed."""
NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but without any warranty; without even the
implied warranty of merchantability or fitness for a particular purpose. See the GNU {0} Public License for more
details. You should have received a copy of the GNU {0} Public License along with this program."""
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The software
is provided "as is" and the author disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness.""",
    "BSD-2-Clause": BSD.format(""),
    "BSD-3-Clause": BSD.format(NO_ENDORSEMENT),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": GNU.format("General", "2"),
    "GPL-3.0": GNU.format("General", "3"),
    "LGPL-2.1": GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU.format("Lesser General", "3"),
    "AGPL-3.0": GNU.format("Affero General", "3"),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
    RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES: list[tuple[str, str]] = [
    *LICENSE_TEXTS.items(),
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES],
    *[
        (spdx, fmt.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in (spdx, *names)
        for fmt in NOTICE_FORMATS
    ],
]
