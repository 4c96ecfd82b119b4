-- Select items that derive class2 and class3 from market, atc3, atc4 and molecule.
CASE
    WHEN market IN ('HTN', 'IHD') AND atc3 IN ('C07A', 'C08A', 'C08B')
        THEN if(atc3 = 'C07A', 'BB', 'CCB')
    WHEN market = 'HTN' THEN MAP {
        'C09A': 'RAASi Plain', 'C09C': 'RAASi Plain', 'C09B': 'RAASi FDC', 'C09D': 'RAASi FDC',
        'C02A': 'ANTI-HTN', 'C02B': 'ANTI-HTN', 'C02C': 'ANTI-HTN', 'C03A': 'DIURETICS'}[atc3]
    WHEN market = 'Diabetes' THEN MAP {
        'A10H': 'SULPHONYLUREA', 'A10J': 'BIGUANIDE', 'A10K': 'GLITAZONE', 'A10L': 'AG Is',
        'A10M': 'METAGLINIDE', 'A10N': 'DPP-IV', 'A10P': 'SGLT2', 'A10S': 'GLP-1',
        'A10X': 'OTHERS'}[atc3]
    WHEN market = 'IHD' AND atc3 = 'C01E' THEN 'NITRITES'
    WHEN market = 'IHD' AND atc3 = 'C01D' AND molecule IS NOT NULL
        THEN if(molecule = 'TAVOMEZINE', 'TMZ', 'OTHERS')
    WHEN market = 'Venous Disease' THEN if(atc3 LIKE 'V03%', 'TCM',
        MAP {'C05A': 'HD Topical', 'C05B': 'CVD Topical', 'C05C': 'VAD Oral'}[atc3])
END AS class2,
coalesce(
    MAP {'C09A': 'ACEi PLAIN', 'C09C': 'ARB PLAIN'}[atc3],
    MAP {'C09B3': 'A+C FDC', 'C09D3': 'A+C FDC', 'C09B1': 'A+D FDC', 'C09D1': 'A+D FDC'}[atc4]
) AS class3
