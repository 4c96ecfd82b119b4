-- Select items that split `pack_desc` into pack_form, strength and pack_size.
regexp_replace(pack_desc, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
nullif(strpos(regexp_replace(spaced, '\p{Nd}', '0'), '0'), 0) AS first_digit,
length(spaced) + 1 - nullif(strpos(reverse(spaced), ' '), 0) AS last_space,
trim(regexp_replace(left(spaced, first_digit - 1), ' +', ' ', 'g')) AS pack_form,
trim(regexp_replace(substr(left(spaced, last_space), first_digit), ' +', ' ', 'g')) AS strength,
if(substr(spaced, last_space + 1) SIMILAR TO '[0-9]{1,9}(\.[0-9]+)?',
    try_cast(split_part(substr(spaced, last_space + 1), '.', 1) AS INT), NULL) AS pack_size
