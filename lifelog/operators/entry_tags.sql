SELECT owner_id, entry_id, tag FROM bridge
