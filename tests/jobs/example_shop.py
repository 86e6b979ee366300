"""Synthetic test data: seven orders from three customers, with deliberate data quality issues."""

from textwrap import dedent

from starloom.schemas import SOURCES

FILE_PREFIX = "shop_"

RECORDS = {
    "orders": """
        o1,c1,delivered,2018-01-10 09:00:00,2018-01-15 09:00:00,
        o2,c2,delivered,2018-02-10 09:00:00,2018-02-15 09:00:00,
        o3,c3,delivered,2018-03-10 09:00:00,2018-03-15 09:00:00,
        o4,c4,delivered,2018-04-10 09:00:00,2018-04-15 09:00:00,
        o5,c5,canceled,2018-05-10 09:00:00,2018-05-15 09:00:00,
        o6,c6,delivered,2018-06-10 09:00:00,not-a-date,
        o7,c7,delivered,2018-07-10 09:00:00,2018-07-15 09:00:00,
    """,
    "customers": """
        c1,u1,01000,alpha,AA
        c2,u1,01000,alpha,AA
        c3,u1,02000,beta,BB
        c4,u1,01000,alpha,AA
        c5,u1,03000,gamma,CC
        c6,u2,03000,gamma,CC
        c7,u3,02000,beta,BB
    """,
    "products": """
        p1,toys,100,10,10,10
        p2,NA,,20,20,20
        p3,books,300,abc,30,30
        p4,books,900,40,40,40
    """,
    "order_items": """
        o1,1,p1,,10.00,1.00
        o1,2,p1,,10.00,1.00
        o1,3,p2,,5.50,0.50
        o2,1,p3,,20.00,2.00
        o2,2,p9,,99.00,9.00
        o3,1,p1,,oops,1.00
        o4,1,p4,,40.00,4.00
        o4,2,p4,,40,00,4.00
        o5,1,p1,,10.00,1.00
        o7,1,p2,,5.50,0.50
    """,
    "order_payments": """
        o1,1,card,3,20.00
        o1,2,voucher,1,8.00
        o2,1,card,2,130.00
        o3,1,card,x,11.00
        o4,1,card,1,44.00
        o5,1,card,1,11.00
    """,
}


def files(records: dict[str, str] = RECORDS, batch: str = "all") -> dict[str, str]:
    """Return CSV contents with a header row, keyed by file name, for each source in `records`."""
    headers = {source.name: ",".join(source.columns) for source in SOURCES}
    return {
        f"{FILE_PREFIX}{name}_{batch}.csv": f"{headers[name]}\n{dedent(lines).strip()}\n"
        for name, lines in records.items()
    }
