-- The short promo code of every distinct line as the shipping report lists it: offer
-- description without spaces, cut to 12 characters ('' for a blank one); 'SO' + offer id when
-- the description is NULL or the offer row is missing.
SELECT l.sales_order_id,
       CASE WHEN o.special_offer_id IS NULL OR o.description IS NULL
            THEN 'SO' || CAST(l.special_offer_id AS VARCHAR)
            ELSE left(replace(o.description, ' ', ''), 12) END AS promo_code
FROM $distinct_order_lines l
LEFT JOIN special_offer o ON o.special_offer_id = l.special_offer_id
