SELECT * FROM $price_revisions WHERE symbol = 'QZEVRA' ORDER BY date DESC, version_no DESC LIMIT 20
