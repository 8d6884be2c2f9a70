"""Generic DataFrame operators: reshaping, pairing, keys and ordered scans."""
