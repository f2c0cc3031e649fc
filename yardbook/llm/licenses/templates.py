"""Default templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Public licence names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
GRANT_PHRASES = ("Licensed under", "Released under", "Distributed under")

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} "
    "of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)

# Standard notices and grant clauses for these licences, plus the "All rights reserved" notice.
LICENSE_CLAUSES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
    "this file except in compliance with the License. You may obtain a copy of the License at",
    "LicenseRef-BSD": _BSD_GRANT,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
    "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "GPL-2.0": _GNU_NOTICE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE.format("General", 3),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

COMMON_TEMPLATES = (
    *(LicenseTemplate(*clause) for clause in LICENSE_CLAUSES.items()),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx, f"{grant} {name}")
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
        for grant in GRANT_PHRASES
    ),
)
