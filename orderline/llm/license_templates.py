"""Licence notice templates, grouped by licence family."""

from collections.abc import Iterator

UNKNOWN = "unknown"

# Common names for the licences in each family.
LICENSE_NAMES = {
    "agpl": [
        "the GNU Affero General Public License, version 3",
        "the AGPL",
        "the AGPLv3",
    ],
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ],
    "bsd": [
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ],
    "lgpl": [
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL",
        "the LGPLv3",
    ],
    "mit": ["the MIT License", "an MIT-style license"],
    "mpl": ["the Mozilla Public License, version 2.0", "the MPL 2.0"],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
}

# Phrases that precede the licence name in a short notice.
GRANT_PHRASES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "under the terms of",
]

# Identifiers from the SPDX licence list.
SPDX_IDS = {
    "agpl": ["AGPL-3.0"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc-by-nd": ["CC-BY-ND-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation"
)

# Distinctive sentences from the licence texts and standard headers.
BOILERPLATE = {
    "agpl": [_GNU_NOTICE.format("Affero ")],
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "gpl": [_GNU_NOTICE.format("")],
    "lgpl": [_GNU_NOTICE.format("Lesser ")],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
}

# Sentences that share vocabulary with notices but do not grant a known licence.
HARD_NEGATIVES = [
    "The pilot had no license and was released under caution",
    "The bar is licensed under the terms of the city code",
    "This work is licensed under a custom license",
    "This file is distributed under the license named in the agreement",
    "The album was released under a new label",
    "The report is available under the following link",
    "The book was published under a pen name",
    "Version 2.0 was released to the general public in 3 countries",
    "Version 4.0 is an international edition with a creative design",
    "She studied at MIT and wrote software there",
    "The Apache server and the Mozilla browser run on BSD and GNU systems",
    "All seats are reserved, and all members have equal rights",
    "The rights to the film were sold",
    "Send a copy to any person by cc, free of charge",
    "The public asked for a new domain",
    "Permission is granted to leave early if the conditions are met",
    "The talks were confidential, and the format is proprietary",
    "Licensed under the Eclipse Public License, version 2.0",
    "SPDX-License-Identifier: LicenseRef-1.0",
]


def templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(family, text)`` pair for each built-in notice."""
    for family, names in LICENSE_NAMES.items():
        yield from (
            (family, f"{grant} {name}") for name in names for grant in GRANT_PHRASES
        )
    for family, ids in SPDX_IDS.items():
        yield from ((family, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in ids)
    for family, sentences in BOILERPLATE.items():
        yield from ((family, sentence) for sentence in sentences)
