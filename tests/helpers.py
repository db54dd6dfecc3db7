"""Writing small landing folders for tests."""

from __future__ import annotations

import os


def land(folder: str, name: str, lines: list[str], mtime: float | None = None) -> str:
    """Write ``lines`` as file ``name`` in ``folder`` (modified at ``mtime`` seconds since the epoch)."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


# The clean records, as the same bytes for a .csv and a .txt file; made up for the test.
CLEAN_LINES = [
    "1,2021-03-01,Yerli,Kadıköy,Moda,K-01,Sahil Parkı,120",
    "2,2021-03-01,Yabancı,Fatih,Sultanahmet,F-07,Meydan,45",
    "3,2021-03-01,Yerli,Şişli,Mecidiyeköy,S-03,Metro Girişi,80",
    "4,2021-03-01,Bilinmiyor,Üsküdar,Salacak,U-02,İskele,3",
    "5,2021-03-02,Yabancı,Fatih,Sultanahmet,F-07,Meydan,55",
    "6,2021-03-02,Yerli,Kadıköy,Moda,K-01,Sahil Parkı,0",
    "7,2021-03-02,Bilinmiyor,Üsküdar,Salacak,U-02,İskele,7",
    "8,2021-03-02,Yerli,Şişli,Mecidiyeköy,S-03,Metro Girişi,100",
]
