"""Labelled paragraphs for the licence classifier."""

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Templates per licence family: the canonical name first, followed by aliases, SPDX identifiers and
# sentences from its standard notices.
TEMPLATES = {
    "mit": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "apache": (
        "Apache License",
        "Apache 2.0 license",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "BSD License",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "isc": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "gpl": (
        "GNU General Public License",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "Licensed under GPLv2",
        "Licensed under GPLv3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU Library General Public License",
        "Licensed under the GNU Library General Public License, version 2.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "gfdl": (
        "GNU Free Documentation License",
        "SPDX-License-Identifier: GFDL-1.3-or-later",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    "artistic": (
        "Artistic License",
        "Licensed under the Artistic License 2.0.",
        "SPDX-License-Identifier: Artistic-2.0",
    ),
    "mpl": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "epl": (
        "Eclipse Public License",
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ),
    "cc-by": (
        "CC BY 2.0",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Licensed under CC BY 4.0.",
        "creativecommons.org/licenses/by/4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Licensed under CC BY-SA 4.0.",
        "creativecommons.org/licenses/by-sa/4.0",
        "Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC 4.0.",
        "creativecommons.org/licenses/by-nc/4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Sentences that use licence vocabulary but do not name a known family.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed to sell wine.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under the Example Community License, version 2.0.",
    "Released under a custom license.",
    "SPDX-License-Identifier: LicenseRef-Custom",
    "See the license file for details.",
    "The researchers at MIT released a new version of the software.",
    "Version 2.0 of the Apache server is available to the general public.",
    "The program runs on GNU and BSD systems.",
    "All seats are reserved, and passengers have rights.",
    "Mozilla released version 3.0 during the eclipse.",
    "Send a copy by mail and cc the publisher.",
    "Permission was granted to use the public library free of charge.",
    "The source code and documentation files are included in version 4.0.",
    "This creative work is known in the international domain.",
)

# Sentence templates that apply the named licence.
GRANTS = (
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "Available under the {}.",
    "Covered by the {}.",
    "Subject to the {}. See the license file for details.",
)

# Sentence templates that mention a licence without applying it.
MENTIONS = (
    *(f"Not {grant.lower()}" for grant in GRANTS),
    "No longer under the {}.",
    "The {} does not apply.",
    "Incompatible with the {}.",
    "Unlike the {}.",
)

# Calibration set, held out from training: sentences that apply a licence, and negatives that do not.
HELD_OUT_GRANTS = (
    "All files in this folder fall under the {}.",
    "Readers may reuse these pages as the {} allows.",
    "Our firmware ships with the {} attached.",
    "Terms of use for the data set: {}",
)
HELD_OUT_NEGATIVES = (
    "Please note that the logo is not covered by the {} at all.",
    "Since last spring the fonts are no longer offered with the {}.",
    "A fishing license costs less for members of the public.",
    "The plugin is licensed under the Fictional Labs Source License.",
    "Free software and documentation are provided by the foundation.",
)

# English stop words, which carry no licence signal on their own.
STOP_WORDS = (
    "a an and any are as at be by can does for from in into is it may no not of on or shall that the this to via was "
    "with you"
).split()
