"""DataFrame operators: windows, rankings, visitors, fraud caps, login and order detection,
reconciliation, late data and ordered scans."""
