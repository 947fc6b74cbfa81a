SELECT ['COMMUNITY HOSPITAL', 'CENTER', 'CTR', 'MEDICAL', 'MEDICAL CENTER', 'REGIONAL CENTER', 'HOSPITAL COMPANY',
        'HOSPITAL CENTER', 'COMMUNITY', 'HSP', 'HEALTH CENTER', 'HEALTH CTR'] AS generic_terms
