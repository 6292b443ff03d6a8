"""Wording of common licence notices, by SPDX identifier.

``LicenseRef-BSD`` is a BSD notice that fits several versions, and
``LicenseRef-All-Rights-Reserved`` one that grants nothing.
"""

#: Names by which short notices call a licence.
_NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "LicenseRef-BSD": ["BSD License", "BSD-style License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 License", "Creative Commons Zero", "Creative Commons CC0"],
}
_SHORT = ("under the {}", "under {}", "under a {}", "terms of the {}", "License: {}")

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD = (
    f"{_REDISTRIBUTION}: Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
        "MIT License Copyright (c)",
        "The MIT License (MIT)",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ],
    "LicenseRef-BSD": [_REDISTRIBUTION],
    "0BSD": [_ISC],
    "ISC": [f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
    ],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "Creative Commons Legal Code CC0 1.0 Universal"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

for _id, _kind, _version, _date in (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
):
    _name, _letters = f"GNU {_kind} Public License", _id.split("-")[0]
    NOTICES[_id] = [
        f"This work is licensed under the {_name}, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
        f"published by the Free Software Foundation, either version {_version} of the License",
        f"under the terms of the {_name} version {_version} as published by the Free Software Foundation",
        f"{_name} Version {_version}, {_date}",
    ]
    _NAMES[_id] = [f"{_name} version {_version}", f"{_name} v{_version}", f"{_name} {_version}"]
    _NAMES[_id] += [f"{g}{_letters}{v}{_version}" for g in ("", "GNU ") for v in ("v", " v", " version ", " ", "-")]

for _letters, _kind in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _reach in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _id = f"CC-{_letters}-{_version}"
        _name = f"Creative Commons {_kind} {_version}"
        NOTICES[_id] = [f"This work is licensed under a {_name} {_reach} License.", f"Licensed under CC {_letters} {_version}."]
        _NAMES[_id] = [_name, f"CC {_letters} {_version}"]

for _id, _texts in NOTICES.items():
    _texts += [short.format(name) for name in _NAMES.get(_id, ()) for short in _SHORT]
    if not _id.startswith("LicenseRef-"):
        _texts += [f"SPDX-License-Identifier: {_id}", f"License: {_id}"]
