"""Builders of small company pages for tests. All names, figures and links
are made up for the tests."""

HEAD = """<div id="top">
  <div class="flex flex-space-between flex-gap-8"><div><h1> Acme Ltd </h1></div></div>
  <div class="company-links show-from-tablet-landscape"><a href="https://acme.example">Site</a></div>
  <div class="company-info"><div class="company-profile">
    <p>Makes anvils &amp; hammers.</p>
    <div class="company-links hide-from-tablet-landscape margin-top-20">
      <a href="https://acme.example">Site</a>
      <a href="https://bse.example/1">BSE</a>
      <a href="https://nse.example/ACME">NSE</a>
    </div>
  </div></div>
</div>
<section id="peers"><p class="sub">Sector:  Metals  Industry:  Iron Goods</p></section>
"""


def table(headers, rows, cls="data-table wide"):
    th = "".join(f"<th>{h}</th>" for h in [""] + list(headers))
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<table class="{cls}"><thead><tr>{th}</tr></thead><tbody>{body}</tbody></table>'


def section(sid, headers, rows):
    return f'<section id="{sid}">{table(headers, rows)}</section>'


def shareholding(headers, rows):
    return f'<section id="shareholding"><div id="yearly-shp">{table(headers, rows)}</div></section>'


def full_page(profit=None, balance=None, cash=None, ratios=None, share=None, head=HEAD):
    """A page with five sections; each argument is (headers, rows) or None for
    the default, or the string 'omit' to leave the section out."""
    parts = [head]
    defaults = {
        "profit-loss": (["Mar 2023", "Mar 2024", "TTM"],
                        [["Revenue&nbsp;<span>+</span>", "1,000", "1,200", "1,250"], ["OPM %", "12%", "", "-3%"]]),
        "balance-sheet": (["Mar 2022", "Mar 2023", "Mar 2024"], [["Total Assets", "400", "500", "600"]]),
        "cash-flow": (["Mar 2023", "Mar 2024"], [["Net Cash Flow", "-5", "8"]]),
        "ratios": (["Mar 2023", "Mar 2024"], [["ROCE %", "10%", "11%"]]),
    }
    given = {"profit-loss": profit, "balance-sheet": balance, "cash-flow": cash, "ratios": ratios}
    for sid, default in defaults.items():
        spec = given[sid]
        if spec == "omit":
            continue
        parts.append(section(sid, *(spec or default)))
    if share != "omit":
        parts.append(shareholding(*(share or (["Mar 2024"], [["No. of Shareholders", "1,23,456"]]))))
    return "\n".join(parts)
