"""Small edge-case tables. All data is synthetic, including the malformed CSV text."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from deckvision.sources.tables import SCHEMAS
from tests.support.tables import append_rows

RANK_NAMES = "ace two three four five six seven eight nine ten jack queen king".split()
SUIT_NAMES = ["clubs", "diamonds", "hearts", "spades"]
MANIFEST_HEADER = "class index,filepaths,labels,card type,data set"


def at(hours: float) -> datetime:
    return datetime(2026, 1, 30, tzinfo=UTC) + timedelta(hours=hours)


def manifest() -> list[tuple]:
    rng, rows = random.Random(1), []
    for i in range(400):
        class_index = 0 if i % 3 == 0 else rng.randrange(53)
        rank = RANK_NAMES[class_index // 4] if class_index < 52 else "xxx"
        name = (
            f"{rank} of {SUIT_NAMES[class_index % 4]}" if class_index < 52 else "joker"
        )
        edge_cases = [
            [None, -1, 53, 2**31 - 1, 7],
            [
                None,
                "",
                "a.lnk",
                "a_xlnk.png",
                "lnk.png",
                "a.LNK",
                "output/a",
                "OUTPUT",
                "a\rlnk",
                "a\nlnk",
            ],
            [
                None,
                "",
                "Ace of Spades",
                "ace of spades ",
                "ace of spades\n",
                "a of b of clubs",
                " of hearts",
            ],
            [None, "xxx ", "áce", "ｔｅｎ", "🃏"],
            [None, "", "Train", "train ", "val"],
        ]
        valid_values = [
            class_index,
            "hot.png" if i % 3 == 1 else f"{i}.png",
            name,
            rank,
        ]
        valid_values.append(rng.choice(["train", "train", "test", "valid"]))
        values = [
            rng.choice(cases) if rng.random() < 0.15 else v
            for cases, v in zip(edge_cases, valid_values)
        ]
        rows.append((rng.getrandbits(64) - 2**63, *values))
    return rows


def manifest_files() -> list[tuple]:
    contents = {
        "plain.csv": f"{MANIFEST_HEADER}\n1,a.png,ace of clubs,ace,train\n1,a.png,ace of clubs,ace,test\n",
        "windows.csv": f"\ufeff{MANIFEST_HEADER}\r\n\r\n2,b.png,x,two,valid\r\n007,hot.png,x,Ace,train",
        "reordered.csv": 'note,data set,"card type",labels,filepaths,class index\n'
        ",test,ten,t,a.png,9\n",
        "quotes.csv": f'{MANIFEST_HEADER}\n3,"c, ""d"".png","",ace,train\n3,"c, ""d"".png","""",ace,train\n'
        '3,c"d,x,ace,train\n3,"c"d,x,ace,train\n3,"open,x,ace,train\n3, "c",x,ace,train\n'
        '"3","e\\","x","🃏","a\rb"\n',
        "lengths.csv": f"{MANIFEST_HEADER}\n1,a,b,c\n1,a,b,c,d,e\n1,a,b,c,d,\n,,,,\n \n\n\n1, , , , \n",
        "indexes.csv": MANIFEST_HEADER
        + "".join(
            f"\n{index},i.png,x,ace,train"
            for index in ("-1", "+1", "1.0", " 1", "١", "1" * 10, "9" * 9)
        ),
        "twice.csv": f"{MANIFEST_HEADER},labels\n1,a.png,x,ace,train,y\n",
        "cased.csv": "Class Index,filepaths,labels,card type,data set\n1,a.png,x,ace,train\n",
        "late header.csv": f"\n{MANIFEST_HEADER}\n1,a.png,x,ace,train\n",
        "broken header.csv": f'"{MANIFEST_HEADER}\n1,a.png,x,ace,train\n',
        "only header.csv": MANIFEST_HEADER,
        "empty.csv": "",
        "ｚ.csv": f"{MANIFEST_HEADER}\n4,tie.png,x,ace,train\n",
        "🃏.csv": f"{MANIFEST_HEADER}\n5,tie.png,x,ace,train\n",
    }
    return [(name, at(name == "plain.csv"), text) for name, text in contents.items()]


def training_runs() -> list[tuple]:
    return [
        (run_id, ("rank", "card", "resnet", "Rank")[run_id % 4], at(run_id))
        for run_id in range(1, 60)
    ]


def score_log() -> list[tuple]:
    rng, rows = random.Random(2), []
    row_ids = [row[0] for row in manifest()[:90]] + [1, 2, 3, 4, 5, 6]
    for run_id in range(7):
        num_classes = 60 if run_id % 4 == 1 else 20
        for epoch in (0, 1, 5):
            for index, row_id in enumerate(row_ids):
                label = rng.randrange(num_classes)
                logits = [
                    float(rng.randrange(-3, 4)) * rng.choice([1, 1, 1500])
                    for _ in range(num_classes)
                ]
                if run_id != 6:
                    logits[label] += 4500 * (rng.random() < 0.5)
                else:
                    logits[label] = -9000.0
                if rng.random() < 0.1:
                    logits[rng.randrange(num_classes)] = rng.choice(
                        [None, nan, inf, -inf]
                    )
                if rng.random() < 0.05:
                    logits = rng.choice(
                        [None, [], [nan, inf, nan], [-0.0, 0.0], [-inf, -inf], [None]]
                    )
                if rng.random() < 0.05:
                    label = rng.choice([None, -1, num_classes, 2**31 - 1])
                split = ("train", "test", "valid", "valid", "Valid")[index % 5]
                rows.append(
                    (
                        run_id,
                        epoch,
                        split,
                        index // 40 * 7,
                        row_id,
                        label,
                        logits,
                        at(rng.random()),
                    )
                )
    # Accuracies of 1/32 and 3/32 fall exactly halfway between rounded values, testing tie-breaking.
    for epoch, num_correct in enumerate((1, 3, 3)):
        rows += [
            (8, epoch, "test", 0, i, int(i < num_correct), [0.0, 1.0], at(0))
            for i in range(32)
        ]
    rows += rng.sample(rows, 200) + [rows[2]] * 700
    rng.shuffle(rows)
    return rows


def epoch_log() -> list[tuple]:
    rng, rows = random.Random(3), []
    for run_id in range(52):
        epochs = sorted(rng.sample(range(60), rng.choice([1, 5, 25, 45])))
        for index, epoch in enumerate(epochs):
            loss = max(8 - index * (run_id % 5) / 8, 2) + rng.randrange(4) / 8
            accuracy = (
                0.0
                if run_id % 11 == 0
                else rng.choice([0, 12.5, 50, 50, 75.25, run_id])
            )
            values = [rng.random(), 50.0, loss, 4, accuracy]
            edge_cases = [
                [None, nan, inf],
                [None],
                [None, nan, inf, -inf],
                [None, 0, -1],
                [None, nan],
            ]
            values = [
                rng.choice(cases) if rng.random() < 0.08 else v
                for cases, v in zip(edge_cases, values)
            ]
            if run_id % 13 == 5:
                values[4] = index - 100.0
            if run_id % 13 == 1:
                values[2] = None
            if run_id in (2, 3) and index < 2:
                values[2] = nan if run_id == 2 else inf
            rows.append((run_id, epoch, *values, at(rng.random())))
    rows += rng.sample(rows, 100) + [rows[30]] * 400
    rng.shuffle(rows)
    return rows


def checkpoints() -> tuple[list[tuple], list[tuple]]:
    model_scores = [
        ("a", 3, nan),
        ("a", 2, 50.0),
        ("a", 2, 50.0),
        ("a", 1, None),
        ("b/c=1", 0, None),
    ]
    model_scores += [
        ("007", 0, 1.0),
        ("gap", 0, 1.0),
        ("short", 0, 1.0),
        ("mixed", 0, 1.0),
        ("bare", 0, 1.0),
    ]
    headers = [
        (i, name, "strided", 32, False, epoch, 1, accuracy, 0.0, at(i))
        for i, (name, epoch, accuracy) in enumerate(model_scores)
    ]
    tensors = []
    for i in (0, 1, 2, 3, 4, 5, 99):
        for slot in ("value", "m"):
            tensors += [
                (i, "w", slot, [2, 3], 1, [4.0, -5.5, i]),
                (i, "w", slot, [2, 3], 0, [0.1, -2.0]),
            ]
            tensors += [
                (i, "w", slot, [2, 3], 2, [6.0]),
                (i, "b", slot, [1], 0, [-1e-30]),
            ]
    tensors += [(6, "w", "value", [2], 0, [1.0]), (6, "w", "value", [2], 2, [2.0])]
    tensors += [(7, "w", "value", [3], 0, [1.0, 2.0]), (7, "b", "value", [1], 0, [1.0])]
    tensors += [(8, "w", "value", [2], 0, [1.0]), (8, "w", "value", [1, 2], 1, [2.0])]
    return headers, tensors


def write_all(folder) -> str:
    tables = {
        "card_manifest": manifest(),
        "manifest_files": manifest_files(),
        "training_runs": training_runs(),
        "score_log": score_log(),
        "epoch_log": epoch_log(),
    } | dict(zip(("checkpoints", "checkpoint_tensors"), checkpoints()))
    for table_name, rows in tables.items():
        for part in range(3):
            append_rows(folder, table_name, rows[part::3])
    return str(folder)


def write_empty_tables(folder) -> str:
    for table_name in SCHEMAS:
        append_rows(folder, table_name, [])
    return str(folder)
