"""Writers: table layouts, keyed upserts, quarantine, preview and topics."""
