"""Text templates for common licenses: standard notices and typical one-line statements."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    text: str


# Keyword prefixes that mark a passage as a candidate for matching. Every template must contain such a keyword.
KEYWORD_PREFIXES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "software",
    "disclaimer",
)

LICENSE_TEMPLATES = (
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", "Licensed under the MIT License."),
    LicenseTemplate("MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "GPL-2.0-only", "Licensed under the GNU General Public License, version 2."
    ),
    LicenseTemplate(
        "GPL-3.0-only", "Licensed under the GNU General Public License, version 3."
    ),
    *(
        LicenseTemplate(
            f"{short_name}-{spdx_version}-or-later",
            f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
            License as published by the Free Software Foundation, either version {version} of the License, or (at your
            option) any later version.""",
        )
        for short_name, name, version, spdx_version in (
            ("GPL", "General", "2", "2.0"),
            ("GPL", "General", "3", "3.0"),
            ("LGPL", "Lesser General", "2.1", "2.1"),
            ("LGPL", "Lesser General", "3", "3.0"),
            ("AGPL", "Affero General", "3", "3.0"),
        )
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", text)
        for terms, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for text in (
            f"Licensed under CC {terms} 4.0.",
            f"Licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
)
