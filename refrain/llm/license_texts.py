"""Reference text used to train the license classifier and confirm its predictions."""

UNKNOWN = "unknown"

# Names and aliases of each license family, as they appear in notices.
LICENSE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "BSD": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
    ],
    "ISC": ["ISC License"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
    ],
    "CC-BY": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "The Unlicense"],
}

# Copyright notices that reserve all rights. These also appear at the top of many open licenses.
RIGHTS_RESERVED_NOTICES = [
    "All rights reserved",
    "Copyright by the authors. All rights reserved",
]

# Standard boilerplate for each license family.
LICENSE_EXCERPTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ],
    "MPL": ["If a copy of the MPL was not distributed with this file"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        *RIGHTS_RESERVED_NOTICES,
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

# Format strings for notices that grant a license by name.
NOTICE_FORMATS = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}. See the file LICENSE for details.",
    "Copyright by the authors. All rights reserved. Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "SPDX-License-Identifier: {}",
]

# Licenses outside the listed families. Used with NOTICE_FORMATS so the model learns that a grant alone implies no family.
OTHER_LICENSE_NAMES = [
    "Eclipse Public License, version 2.0",
    "European Union Public License",
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "GNU Free Documentation License",
    "Open Government License 3.0",
    "Open Content License 4.0",
    "license agreement",
]

# Hard negatives: prose that shares vocabulary with license notices but grants no license.
NEGATIVE_EXAMPLES = [
    "The students met at MIT and founded a software company.",
    "Researchers at MIT released a new version of their work.",
    "The Apache web server writes one line for each request.",
    "The server runs on BSD, and the tools come from the GNU project.",
    "Mozilla released version 3 of its browser to the general public.",
    "You need a driving license and a permission from the owner.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and human rights are the topic.",
    "Please cc the authors by mail and attach a copy of the file.",
    "The House of Commons praised the creative work.",
    "The domain of the function is the set of binary forms.",
    "The meeting was confidential, and no part of it was made public.",
    "The weather stayed fine, so we walked home along the river.",
]

# Words that carry no signal on their own.
STOP_WORDS = "a an and any are as at be by can for if in is it may not of on or that the this to was with you".split()
