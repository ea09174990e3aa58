SELECT system_id, identity_id, id_count FROM identities
