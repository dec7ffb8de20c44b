"""Reference texts used to train the licence classifier and verify its predictions."""

# Standard notices and opening clauses of public licences, by licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted without the prior written permission of the "
        "publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Licence names as they appear in notices, and the prefixes that introduce them.
NAMES = {
    "apache": ("the Apache License", "the Apache 2.0 license"),
    "mit": ("the MIT License",),
    "bsd": ("the BSD License", "the BSD 3-Clause License"),
    "gpl": ("the GNU General Public License", "the GNU GPL"),
    "lgpl": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL"),
    "mpl": ("the Mozilla Public License",),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0 1.0",),
}
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Available under",
    "Distributed under the terms of",
)

# Synthetic sentences that share vocabulary with notices but do not grant a known licence.
HARD_NEGATIVES = (
    "The restaurant is licensed under state law, and its license is displayed at the door.",
    "This work is licensed under the terms of a separate agreement with the publisher.",
    "The prisoner was released under the terms of a general amnesty.",
    "She studied at MIT and published her work there.",
    "The Apache web server is available in version 2.4.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and human rights are the subject of the lecture.",
    "GNU tools and BSD systems can be built from source code.",
    "The House of Commons praised a creative international program.",
    "Send a copy of this file by mail and cc the author.",
    "You may not use the library without written permission.",
    "The domain was registered by the Mozilla Foundation.",
    "Many people wonder whether the GPL or the MIT License suits their software.",
    "SPDX-License-Identifier: NOASSERTION",
)

# Stop words that do not indicate a licence on their own.
COMMON_WORDS = frozenset(
    "a all an and any are as at be been by can for from has her in into is it its may more no not of on one or she "
    "that the their there this to v via was with you".split()
)


def templates() -> dict[str, list[str]]:
    """Return all notice templates by licence family, including every combination of prefix and licence name."""
    generated = {
        family: [f"{prefix} {name}." for name in names for prefix in NOTICE_PREFIXES]
        for family, names in NAMES.items()
    }
    return {
        family: [*NOTICES.get(family, ()), *generated.get(family, ())]
        for family in sorted({*NOTICES, *NAMES})
    }
