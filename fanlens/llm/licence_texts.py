"""Notices by which well-known licences are applied, and sentences that only mention licences."""

# Family: its usual notices and the sentences of its grant.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GNU GPL v2.",
        "Released under GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "BSD License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
        "file.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License.",
    ],
    "CC BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License.",
    ],
    "CC BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ],
    "CC BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
        "International License.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to "
        "this work under a CC0 license.",
        "Licensed under CC0 1.0 Universal.",
        "Dedicated to the public domain (CC0).",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either "
        "in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and "
        "by any means.",
        "Released under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ],
}

# Sentences with words of licensing that name none of the families.
MENTIONS = [
    "Released under the WTFPL.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under the Artistic License 2.0.",
    "Released under the zlib license.",
    "This work is licensed under the Open Database License.",
    "Licensed under the SIL Open Font License, version 1.1.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "All rights reserved under copyright law.",
    "Copyright 2019 by the authors.",
    "He lost his driving licence after the accident.",
    "The bar applied for a licence to sell alcohol.",
    "Copyright law protects books, music and films.",
    "The court held that the licence fee was too high.",
    "You need permission from your parents to take part.",
    "The television licence pays for the broadcaster.",
    "The car comes with a three year warranty.",
    "Their fishing license expired in May.",
    "The software is sold under a commercial license agreement.",
    "Please read the license agreement before you install the program.",
    "A new license plate costs thirty dollars.",
    "The company licensed its patents to a rival.",
    "She asked for permission to leave the room early.",
    "The licence was granted by the city council in the spring.",
    "Photographs may not be used without written permission of the copyright holder.",
    "The warranty does not cover damage by water.",
    "Public domain works may be found in many libraries.",
    "The museum charges a license fee for its pictures.",
]
